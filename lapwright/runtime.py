"""The Spark session, the cluster's shared folder, and running independent jobs side by side."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join key even where the next step then has to shuffle again.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs, folds and batches share many plan fragments; the default of 100 would recompile them all the time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CHECKPOINT_SETUP = threading.Lock()


def session_builder(app_name: str = "lapwright") -> SparkSession.Builder:
    """A builder with the recommended settings; master, memory and partitions are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def shuffle_partitions(spark: SparkSession) -> int:
    """How many ways the session splits a shuffle; salts and value buckets are sized from it."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def application_memory(spark: SparkSession) -> int:
    """The bytes of heap that the application's own JVM may use."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _CHECKPOINT_SETUP:
        active = context.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or active
        if folder is None:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="lapwright-")
        if active is None:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace_path(spark: SparkSession, job: str) -> str:
    """A new path in the shared folder, for a run that was given no output folder."""
    return f"{get_checkpoint_dir(spark)}/lapwright/{job}-{uuid.uuid4().hex}"


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """``df`` in a copy of its session that has further SQL ``settings``. The session itself stays as it is."""
    copy = df.sparkSession.newSession()
    inherited = copy.conf.getAll
    for name, value in {**df.sparkSession.conf.getAll, **settings}.items():
        if name not in inherited or (
            inherited[name] != value and copy.conf.isModifiable(name)
        ):
            copy.conf.set(name, value)
    return _bind_to_session(df, copy)


def _bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    view = f"lapwright_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder, so that it survives lost executors and can be read many times."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise_in_place(df: DataFrame) -> DataFrame:
    """Like ``materialise``, but later jobs know how the rows are partitioned, which an adaptive plan doesn't tell."""
    get_checkpoint_dir(df.sparkSession)
    return _bind_to_session(
        materialise(with_settings(df, {"spark.sql.adaptive.enabled": "false"})),
        df.sparkSession,
    )


def materialise_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialise``, but as Parquet: later jobs read only the columns they need, and know the real size."""
    return _parquet_round_trip(df, new_workspace_path(df.sparkSession, "stage"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``stage`` whose tables last only for the block: they go to a new folder, removed at its end."""
    folder = new_workspace_path(spark, "scratch")
    try:
        yield lambda df: _parquet_round_trip(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        made_here = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        made_here.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            made_here, True
        )


def _parquet_round_trip(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` on the executors for the length of the block; lost parts are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]], at_once: int = 8
) -> list[Any]:
    """Submit independent Spark jobs together, so that small ones fill the gaps that large ones leave.

    Results come back in order. All jobs are waited for before the first failure is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def shared_property[T](build: Callable[[Any], T]) -> property:
    """Like ``cached_property``, but jobs that ask at the same time wait for one result instead of each building it."""
    name = build.__name__

    def get(owner: Any) -> T:
        state = vars(owner)
        with state.setdefault(f"_{name}_lock", threading.Lock()):
            if name not in state:
                state[name] = build(owner)
        return state[name]

    return property(get, doc=build.__doc__)
