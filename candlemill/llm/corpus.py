"""Reader for a corpus directory with one `<name>.parquet` file or subdirectory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candlemill.llm.batches import limit_arrow_batch_size
from candlemill.sources.files import Folder

_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class Corpus:
    """Reads each input table with its declared schema."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Corpus":
        """Open a corpus and limit the session's Arrow batch size to suit long texts."""
        limit_arrow_batch_size(spark)
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Read the plain-text documents."""
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        return self._read_on_all_cores("documents", schema)

    def pages(self) -> DataFrame:
        """Read the raw web pages."""
        return self._read_on_all_cores("pages", "page_id long, url string, html string")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from the training data."""
        return self._read("benchmark", "item_id long, text string")

    def labels(self) -> DataFrame:
        """Read the binary quality and toxicity labels, which cover a subset of the documents."""
        return self._read("labels", "doc_id long, quality int, toxic int")

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))

    def _read_on_all_cores(self, table_name: str, schema: str) -> DataFrame:
        """Read a table, repartitioning only if it is too small to give each core an input split."""
        df = self._read(table_name, schema)
        n_cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            Folder(self.spark, self._path(table_name)).size()
            < n_cores * _MIN_SPLIT_BYTES
        )
        return df.repartition(n_cores) if is_small else df

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"
