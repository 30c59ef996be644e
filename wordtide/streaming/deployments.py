"""Run a table of deployments on one message stream, as separate jobs with independent offsets and isolated failures."""

import logging
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from wordtide.folder import Folder
from wordtide.functions.text import safe_name
from wordtide.operators.lookup import Lookup
from wordtide.schemas import STRING, WORD_COUNTS_SCHEMA
from wordtide.settings import JobSettings, SettingsError
from wordtide.sinks.catalog import CatalogBatchTable, create_database
from wordtide.streaming.base import UnsafeStartError
from wordtide.streaming.word_count import WordCountJob

log = logging.getLogger(__name__)

MAX_CONCURRENT_JOBS = 8
SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9_]{1,64}")
JOB_EXCEPTIONS = (
    PySparkException,
    Py4JJavaError,
    UnsafeStartError,
    OSError,
    ValueError,
)


@dataclass(frozen=True)
class DeploymentResult:
    """Result of one deployment: 'ok', 'refused' for invalid settings, or 'failed' for an error after validation."""

    status: str
    message: str = ""


class DeploymentRunner:
    """Writes word counts for each valid job's topics to a separate table in that job's database.

    Invalid jobs are rejected before any messages are read, and a failing job does not block the others; ``outcomes``
    holds each job's result. Every job has its own checkpoint and ledger, so jobs that are added or fixed later, and
    topics added to a job, start from the beginning. If ``namespace`` is set, databases are prefixed with it and stored
    under ``folder``, which isolates test runs from production databases.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: DataFrame,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.outcomes: dict[str, DeploymentResult] = {}
        self.jobs: dict[str, WordCountJob] = {}
        self._namespace = namespace
        self._counts = (self.folder / "tables" / "counts").create()
        self._settings = settings.withColumns(
            {
                "job": safe_name(col("job_name")),
                "safe_db_name": safe_name(col("db_name")),
            }
        )
        for job in self._settings.toLocalIterator():
            self._admit(job)

    def run(
        self, source: DataFrame, max_concurrent_jobs: int = MAX_CONCURRENT_JOBS
    ) -> dict[str, DeploymentResult]:
        """Run each valid job on the available messages for its topics, and return all deployment results."""

        def run_job(job_name: str) -> None:
            try:
                self.jobs[job_name].drain(source)
                self.outcomes[job_name] = DeploymentResult("ok")
            except JOB_EXCEPTIONS as error:
                self._report(job_name, "failed", error)

        with ThreadPoolExecutor(max_concurrent_jobs) as pool:
            list(pool.map(run_job, self.jobs))
        return self.outcomes

    def totals(self) -> DataFrame:
        """Return the ``total`` count per job and word, aggregated from the jobs' output tables."""
        counts = self._counts.read(
            StructType([StructField("job", STRING), *WORD_COUNTS_SCHEMA])
        )
        job_lookup = Lookup(
            self._settings.select("job", "job_name", "db_name"), ["job"], stored=True
        )
        return (
            job_lookup.attach(counts)
            .groupBy("job_name", "db_name", "word")
            .agg(F.sum("count").alias("total"))
        )

    def _admit(self, job: Row) -> None:
        try:
            settings = JobSettings(job.brokers, job.topics, job.db_name)
            table_path = (self._counts / f"job={job.job}").path
            job_dir = (self.folder / "jobs" / job.job).path
            table = CatalogBatchTable(
                self.spark, self._database(job), job.job, WORD_COUNTS_SCHEMA, table_path
            )
            self.jobs[job.job_name] = WordCountJob(
                self.spark, job_dir, table, topics=settings.topic_names
            )
            self.outcomes[job.job_name] = DeploymentResult("ok")
        except SettingsError as error:
            self._report(job.job_name, "refused", error)
        except JOB_EXCEPTIONS as error:
            self._report(job.job_name, "failed", error)

    def _database(self, job: Row) -> str:
        name = (
            job.db_name
            if SAFE_NAME_PATTERN.fullmatch(job.db_name)
            else job.safe_db_name
        )
        if self._namespace is None:
            return create_database(self.spark, name)
        return create_database(
            self.spark,
            f"{self._namespace}_{name}",
            (self.folder / "databases" / name).path,
        )

    def _report(self, job_name: str, status: str, error: Exception) -> None:
        log.error("job %r %s: %s", job_name, status, error)
        self.outcomes[job_name] = DeploymentResult(status, str(error))
