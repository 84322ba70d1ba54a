"""Remove lines that occur in many documents, counted incrementally in an LSM-style index.

A line's key is the line with ASCII whitespace trimmed and A to Z lowercased. A run is an immutable
directory of ``(line_hash, n_docs)`` rows, bucketed and sorted by hash. Each batch adds a run at
level 0, and a full level is compacted into one run at the next level. Each hash is therefore
rewritten a logarithmic number of times, and a stored run is never shuffled again.

Only DataFrame operations are used.
"""

import re
import string
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daywright.llm.support.buckets import read_buckets, write_buckets
from daywright.llm.support.frames import (
    join_lookup,
    save,
    get_shuffle_partitions,
    text_key,
)
from daywright.sources.files import Folder
from daywright.sources.workspace import materialize, new_run_folder

_RUN_SCHEMA = "line_hash binary, n_docs bigint"
_RUN_NAME = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-min(\d+)-\w+")


class IndexRun(NamedTuple):
    """Metadata for a committed run, parsed from its directory name."""

    name: str
    level: int
    first_batch: int
    last_batch: int
    buckets: int
    min_docs: int

    def holds(self, batch_id: int) -> bool:
        """Return whether this run includes the line counts for ``batch_id``."""
        return self.first_batch <= batch_id <= self.last_batch


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _lower_ascii(line: Column) -> Column:
    translated = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        translated
    )


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``text_key`` and ``line_hashes`` for each row. Blank lines have a null hash."""
    whitespace = F.lit(string.whitespace)
    trimmed = F.transform(
        _split_lines(F.col("text")), lambda line: F.btrim(line, whitespace)
    )
    hashes = F.transform(
        trimmed, lambda line: F.when(line != "", text_key(_lower_ascii(line)))
    )
    return docs.select(
        text_key(F.col("text")).alias("text_key"), hashes.alias("line_hashes")
    )


class LineIndex:
    """An incremental index for finding lines in at least ``min_docs`` documents across batches.

    All state is stored in the committed directories under ``path``, so an interrupted job is safe
    to rerun. Compacted runs stay on disk for active readers. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_docs: int = 10, fanout: int = 3
    ):
        if min_docs < 1 or fanout < 2:
            raise ValueError("min_docs must be at least 1 and fanout at least 2")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._min_docs = min_docs
        self._fanout = fanout
        if any(run.min_docs != min_docs for run in self.runs()):
            raise ValueError(f"the index at {path} was built with another min_docs")

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first. Each batch belongs to exactly one of them."""
        committed_runs = [
            IndexRun(name, *map(int, name_match.groups()))
            for name in self._folder.names("level*")
            if (name_match := _RUN_NAME.fullmatch(name))
            and self._folder.has(f"{name}/_SUCCESS")
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(
            committed_runs, key=lambda run: (run.first_batch, -run.level)
        ):
            if not active_runs or not active_runs[-1].holds(run.first_batch):
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, hashed_df: DataFrame) -> None:
        """Index a batch of :func:`hash_lines` output. Batch ids must be consecutive from 0.

        Batches that are already indexed are skipped. Lines that have reached ``min_docs`` in an
        existing run need no further counting, so anti joins exclude them from the new run.
        """
        runs = self.runs()
        next_batch_id = runs[-1].last_batch + 1 if runs else 0
        if not 0 <= batch_id <= next_batch_id:
            raise ValueError(f"the next batch is {next_batch_id}, not {batch_id}")
        if batch_id == next_batch_id:
            n_buckets = runs[0].buckets if runs else get_shuffle_partitions(self._spark)
            counts_df = self._count_documents(hashed_df).repartition(
                n_buckets, "line_hash"
            )
            for run in runs:
                common_df = self._read(run).filter(F.col("n_docs") >= self._min_docs)
                counts_df = counts_df.join(
                    common_df.hint("merge"), "line_hash", "left_anti"
                )
            self._write(counts_df, 0, batch_id, batch_id, n_buckets)
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the ``line_hash`` of every key that occurs in at least ``min_docs`` documents."""
        counts_df = self._merged(self.runs())
        return counts_df.filter(F.col("n_docs") >= self._min_docs).select("line_hash")

    @staticmethod
    def _count_documents(hashed_df: DataFrame) -> DataFrame:
        # Hex-encode first: array_distinct hashes strings but compares binary values pairwise.
        hex_hashes = F.transform(
            F.array_compact("line_hashes"), lambda line_hash: F.hex(line_hash)
        )
        lines_df = hashed_df.select(
            F.explode(F.array_distinct(hex_hashes)).alias("line")
        )
        return lines_df.groupBy(F.unhex("line").alias("line_hash")).agg(
            F.count("*").alias("n_docs")
        )

    def _compact(self) -> None:
        level, runs = 0, self.runs()
        while level <= max(run.level for run in runs):
            level_runs = [run for run in runs if run.level == level]
            level += 1
            if len(level_runs) >= self._fanout:
                first, last = level_runs[0], level_runs[-1]
                self._write(
                    self._merged(level_runs),
                    level,
                    first.first_batch,
                    last.last_batch,
                    first.buckets,
                )
                runs = self.runs()

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        if not runs:
            return self._spark.createDataFrame([], _RUN_SCHEMA)
        # Spark unions the runs bucket by bucket. For bare columnar scans, Spark 4.1 plans for this
        # but only concatenates them, which would split a line's count. The filter forces a
        # row-based union.
        entries_df = reduce(
            DataFrame.union, (self._read(run).filter("n_docs > 0") for run in runs)
        )
        return entries_df.groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"))

    def _read(self, run: IndexRun) -> DataFrame:
        path = f"{self._folder.path}/{run.name}"
        return read_buckets(self._spark, path, _RUN_SCHEMA, "line_hash", run.buckets)

    def _write(
        self,
        counts_df: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        n_buckets: int,
    ) -> None:
        name = f"level{level}-batches{first_batch}to{last_batch}-buckets{n_buckets}-min{self._min_docs}"
        write_buckets(
            counts_df,
            f"{self._folder.path}/{name}-{uuid4().hex}",
            "line_hash",
            n_buckets,
        )


def drop_lines(
    docs: DataFrame, hashed_df: DataFrame, common_df: DataFrame
) -> DataFrame:
    """Remove the lines listed in ``common_df`` from ``docs``.

    ``hashed_df`` must be the :func:`hash_lines` output for ``docs``. The join with the common lines
    involves only hashes and line numbers. ``text`` is replaced by the remaining lines, and
    ``n_lines`` and ``n_dropped`` are added.
    """
    lines_df = hashed_df.select(
        "text_key", F.posexplode("line_hashes").alias("line", "line_hash")
    )
    common_lookup = save(common_df.withColumn("common", F.lit(True)), "common-lines")
    matched_df = join_lookup(lines_df.dropna(), common_lookup, "line_hash").filter(
        "common"
    )
    dropped_lookup = save(
        matched_df.groupBy("text_key").agg(F.collect_set("line").alias("dropped")),
        "dropped",
    )

    keyed_df = docs.select(
        F.struct("*").alias("doc"), text_key(F.col("text")).alias("text_key")
    )
    split_df = join_lookup(keyed_df, dropped_lookup, "text_key").select(
        "doc",
        _split_lines(F.col("doc.text")).alias("lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    retained_idx = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    cleaned_doc = (
        F.col("doc")
        .withField(
            "text",
            F.array_join(F.transform(retained_idx, lambda i: F.col("lines")[i]), "\n"),
        )
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_dropped", F.size("dropped").cast("long"))
    )
    return split_df.select(cleaned_doc.alias("doc")).select("doc.*")


def remove_common_lines(
    docs: DataFrame, min_docs: int = 10, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Remove all occurrences of lines whose key appears in at least ``min_docs`` rows of ``docs``.

    Rows are added to a new :class:`LineIndex` in ``batches`` batches; the batch count does not
    affect the result. ``text`` is replaced by the remaining lines, joined by newlines. ``n_lines``
    is the original line count and ``n_dropped`` is the number removed.

    A null or empty text counts as one empty line, and blank lines are always kept. A line counts
    once per row, but duplicate rows count separately. Texts are never truncated. Other columns are
    preserved, including nulls, unless an added column has the same name. Empty input gives empty
    output.
    """
    work_dir = new_run_folder(docs.sparkSession, "lines")
    index = LineIndex(docs.sparkSession, f"{work_dir}/index", min_docs, fanout)
    batched_df = hash_lines(docs).withColumn(
        "batch", F.pmod(F.hash("text_key"), F.lit(batches))
    )
    hashed_df = materialize(batched_df, f"{work_dir}/hashed", partition_by="batch")
    for batch_id in range(batches):
        index.add(batch_id, hashed_df.filter(F.col("batch") == batch_id))
    return drop_lines(docs, hashed_df, index.common_lines())
