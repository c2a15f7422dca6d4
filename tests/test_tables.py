"""Tables loaded in pieces or laid out for look-ups."""

from pyspark.sql import functions as F

from sensorflow.plans import sensor_jobs, word_jobs, word_sql
from sensorflow.sinks.tables import load_clean_readings, look_up_word, read_clean_readings, write_word_index

from .compare import duckdb_frame, frames_match


def test_clean_table_is_the_same_however_it_is_loaded(spark, odd_dir, tmp_path):
    readings = sensor_jobs.ingested_readings(spark, odd_dir).cache()
    table = str(tmp_path / "clean")
    for piece in (2, 0, 1, 2, 0):  # out of order, and two pieces twice
        load_clean_readings(readings.filter(F.col("offset") % 3 == piece), table, str(piece))
    ok, message = frames_match(
        read_clean_readings(spark, table).toPandas(), sensor_jobs.clean_table(spark, odd_dir).toPandas()
    )
    readings.unpersist()
    assert ok, message


def test_word_index_matches_sql_and_finds_single_words(spark, odd_dir, tmp_path):
    index = word_jobs.word_index(spark, odd_dir)
    entries = lambda frame: {(r.word, r.line_id): (r.file, r.line_no, list(r.positions)) for r in frame.itertuples()}
    expected = entries(duckdb_frame(word_sql.WORD_INDEX_SQL, odd_dir))
    assert index.count() == len(expected)
    assert entries(index.toPandas()) == expected

    path = str(tmp_path / "index")
    write_word_index(index, path)
    word = max(expected)[0]
    found = look_up_word(spark, path, word)
    assert {r["line_id"] for r in found.collect()} == {line for w, line in expected if w == word}
    assert "EqualTo(word" in found._jdf.queryExecution().toString()
