"""Remove lines that an earlier document has already brought.

Documents come in batches, in the order of their keys.  The hashes of all lines
seen so far lie in sorted runs.  Each batch is merged against the runs, what
none of them holds becomes a run of its own, and several runs of one level are
merged into one of the next, so that a batch never meets many of them.  Runs are
written in hash buckets, each sorted, and join without another shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shotwise.session import ensure_local_checkpoint_dir, frees_shuffles, materialize, shared_dir

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 10
BATCHES = 8
RUNS_PER_LEVEL = 4


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without white space around it, A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE))
    # In a line of ASCII characters alone, the quicker lower() changes nothing but A-Z.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


class SortedRuns:
    """Levelled sorted runs of line hashes ``(a, b)``, each with the ``owner`` that brought the line first."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.write.bucketBy(self.buckets, "a", "b").sortBy("a", "b")
         .option("path", shared_dir(self.spark, "line-run")).saveAsTable(name))
        return name

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, batch: DataFrame) -> None:
        """Take in the lines ``(a, b, owner)`` of a batch whose owners come after all earlier ones."""
        new = batch.groupBy("a", "b").agg(F.min("owner").alias("owner"))
        for name in [n for level in self.levels for n in level]:
            new = new.join(self.spark.table(name), ["a", "b"], "left_anti")
        self.levels[0].append(self._write(new))
        level = 0
        while len(self.levels[level]) == RUNS_PER_LEVEL:
            merged = self._write(self._all(self.levels[level]).repartition(self.buckets, "a", "b"))
            self._forget(self.levels[level])
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(merged)

    def _all(self, names: list[str]) -> DataFrame:
        rows = self.spark.table(names[0])
        for name in names[1:]:
            rows = rows.unionAll(self.spark.table(name))
        return rows

    def first_owners(self) -> DataFrame:
        """``(a, b, owner)`` of every line seen."""
        return self._all([n for level in self.levels for n in level])

    def close(self) -> None:
        self._forget([n for level in self.levels for n in level])
        self.levels = [[]]


@frees_shuffles
def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the lines that a document with a smaller key has too.

    Lines shorter than ``MIN_CHARS`` characters always stay, as do repeats within
    the document that has the line first.  Rows that share a key count as one
    document, those without a key as one that comes last.  Returns ``key``,
    ``n_lines``, ``n_dropped`` and ``kept`` (the lines left, joined again).
    """
    spark = docs.sparkSession
    ensure_local_checkpoint_dir(spark)
    own = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("text_hash"), lines_of(F.col(text)).alias("lines"))
    cuts = docs.agg(F.percentile_approx(F.col(key).cast("long"), [i / BATCHES for i in range(1, BATCHES)], 1000)).first()[0] or []
    turn = sum((F.coalesce(F.col("key") > c, F.lit(True)).cast("int") for c in sorted(set(cuts))), F.lit(0))
    line = own.select("key", "text_hash", turn.alias("turn"), F.posexplode("lines").alias("i", "line"))
    known = line.select("key", "text_hash", "turn", "i", line_key(F.col("line")).alias("line"))
    path = shared_dir(spark, "lines")
    (known.where(F.char_length("line") >= MIN_CHARS)
     .select("key", "text_hash", "turn", "i", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))
     .write.partitionBy("turn").parquet(path))
    hashed = spark.read.schema("key long, text_hash long, i int, a long, b long, turn int").parquet(path)

    runs = SortedRuns(spark)
    for turn in range(len(set(cuts)) + 1):
        runs.add(hashed.where(F.col("turn") == turn).select("a", "b", F.col("key").alias("owner")))
    first = runs.first_owners().withColumnsRenamed({"a": "x", "b": "y"})
    # Joined by document as well, so that no task gets all occurrences of a common line.
    later = hashed.join(first, F.expr("a = x and b = y and key <=> owner"), "left_anti")
    dropped = materialize(later.groupBy("key", "text_hash").agg(F.collect_set("i").alias("gone")), "dropped-lines")
    runs.close()

    both = own.join(dropped.withColumnsRenamed({"key": "k", "text_hash": "h"}),
                    F.expr("key <=> k and text_hash = h"), "left")
    gone = F.coalesce("gone", F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    return both.select(F.col("key").alias(key), F.size("lines").cast("long").alias("n_lines"),
                       F.size(gone).cast("long").alias("n_dropped"),
                       F.array_join(F.transform(stay, lambda i: F.col("lines")[i]), "\n").alias("kept"))
