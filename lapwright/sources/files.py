"""Full-table writers and file system utilities that Spark's readers don't provide."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The normalised, fully qualified URI of the directory."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toString()
            .rstrip("/")
        )

    def has(self, name: str = "") -> bool:
        """Return whether ``name`` exists in the directory. If omitted, check the directory itself."""
        return self._files.exists(self._hadoop_path(f"{self.path}/{name}"))

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._hadoop_path(self.path))
        return summary.getFileCount(), summary.getLength()

    def set_note(self, name: str, text: str) -> None:
        """Write one line of ASCII text to a metadata file."""
        with closing(
            self._files.create(self._hadoop_path(f"{self.path}/{name}"))
        ) as stream:
            stream.writeBytes(text)

    def note(self, name: str) -> str:
        """Return the text last written by ``set_note``, or an empty string if there is none."""
        if not self.has(name):
            return ""
        with closing(
            self._files.open(self._hadoop_path(f"{self.path}/{name}"))
        ) as stream:
            return stream.readLine() or ""

    def set_flag(self, name: str, value: bool) -> None:
        """Store a boolean flag as the content of a metadata file, so clearing it needs no file deletion."""
        self.set_note(name, "1" if value else "")

    def flag(self, name: str) -> bool:
        """Return the value last written by ``set_flag``, or False if it was never set."""
        return bool(self.note(name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as ZSTD-compressed Parquet and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite", compression="zstd")
    return df.sparkSession.read.parquet(path)


def write_report(df: DataFrame, folder: str, name: str) -> None:
    """Write ``df`` as CSV with a header and standard quote escaping, preserving whitespace."""
    df.write.csv(
        f"{folder}/{name}.csv",
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
