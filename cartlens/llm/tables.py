"""Corpus tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class CorpusTable(NamedTuple):
    name: str
    columns: tuple[str, ...]

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's declared columns, dropping any extra data or partition columns."""
        return spark.read.parquet(self.path_in(data_dir)).select(*self.columns)


DOCUMENTS = CorpusTable("documents", ("doc_id", "text", "lang", "source", "n_chars"))
LABELS = CorpusTable("labels", ("doc_id", "quality"))
EMBEDDINGS = CorpusTable("embeddings", ("vec_id", "embedding", "label"))
PAGES = CorpusTable("pages", ("page_id", "url"))
BENCHMARK = CorpusTable("benchmark", ("item_id", "text"))
