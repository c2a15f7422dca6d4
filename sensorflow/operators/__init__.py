"""DataFrame -> DataFrame building blocks, composable with ``df.transform``."""
