"""Sources: text files as a stream, literal records, Kafka reader options."""

import os
import tempfile

from pyspark.sql import functions as F

from sensorflow.functions.tokens import space_tokens
from sensorflow.sources.collection import readings_from_records
from sensorflow.sources.kafka import kafka_options
from sensorflow.sources.text import stream_text_files
from sensorflow.streaming import jobs, state

# made-up text for the test, with CRLF endings, double spaces and an empty line
FILES = [
    "the cat  sat\r\nthe mat\r\n",
    "\r\nthe end\r\n",
    "cat cat the\r\n",
]


def test_text_folder_stream_running_counts(spark):
    root = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(root, "in")
    os.makedirs(source)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")

    def run_once():
        lines = stream_text_files(spark, source, max_files_per_trigger=1)
        tokens = lines.select(F.explode(space_tokens(F.col("line"))).alias("word"))
        jobs.run(state.running_word_counts(tokens), lambda b, i: jobs.write_batch(b, out, i), ckpt)

    for i, text in enumerate(FILES[:2]):
        with open(os.path.join(source, f"part-{i}.txt"), "w", newline="") as handle:
            handle.write(text)
    run_once()
    with open(os.path.join(source, "part-2.txt"), "w", newline="") as handle:
        handle.write(FILES[2])
    run_once()

    got = sorted((r["word"], r["count"]) for r in jobs.read_batches(spark, out).collect())
    all_tokens = [t for text in FILES for line in text.split("\r\n")[:-1] for t in
                  ([""] if line == "" else line.rstrip(" ").split(" "))]
    expected = sorted((w, n) for w in set(all_tokens) for n in range(1, all_tokens.count(w) + 1))
    assert got == expected


def test_records_become_typed_readings(spark):
    df = readings_from_records(spark, [("sensor_1", 1547718199, 35.6), ("sensor_6", 1547718201, 15.4)])
    assert df.schema.simpleString() == "struct<id:string,timestamp:bigint,temperature:double>"
    assert df.count() == 2


def test_kafka_options_name_topic_and_group():
    options = kafka_options("broker:9092", "sensor", "consumer-group")
    assert options["subscribe"] == "sensor"
    assert options["kafka.group.id"] == "consumer-group"
    assert options["kafka.bootstrap.servers"] == "broker:9092"


def test_reading_a_table_readies_the_session(spark, odd_dir):
    import zipfile

    from sensorflow import session
    from sensorflow.sources.tables import read_table

    named = spark.sparkContext.getCheckpointDir()
    read_table(spark, odd_dir, "sensor_feed")
    # a session that names a checkpoint folder keeps it
    assert spark.sparkContext.getCheckpointDir() == named
    assert session.shared_dir(spark) == named
    assert session.new_run_dir(spark, "job").startswith(named)
    # the package travels to the Python workers as one zip of its own folder
    shipped = [f for f in spark.sparkContext.listFiles if f.endswith("sensorflow.zip")]
    assert shipped
    path = shipped[-1].replace("file:", "", 1)
    with zipfile.ZipFile(path) as bundle:
        assert "sensorflow/session.py" in bundle.namelist()
