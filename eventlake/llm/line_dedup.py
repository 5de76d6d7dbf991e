"""Incremental, reversible line-level deduplication across documents.

The index has three tables. `postings` maps line keys to the documents that contain them, `counts`
stores each key's exact document count and the document that retains the line, and `filters` stores
the keys that reach the duplicate threshold as sharded cuckoo filters. Only lines that pass the
filters are looked up in `counts`. The counts in turn determine exactly when a key is added to or
removed from a filter, which makes deletion safe.

Each update writes only the changed rows to its own directory, and becomes visible once a commit
marker references that directory. An interrupted update therefore leaves the index unchanged.
"""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    left,
    length,
    lit,
    max_by,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from eventlake.functions.columns import sum_or_zero
from eventlake.llm import line_filters
from eventlake.llm.corpus import (
    ASCII_WHITESPACE,
    ascii_lower,
    select_document_texts,
    filter_by_ids,
)
from eventlake.operators.joins import (
    find_hot_keys,
    null_safe_join,
    lookup_with_hot_keys,
)
from eventlake.session import shuffle_partitions
from eventlake.sources.filesystem import Location
from eventlake.sources.tables import create_empty_df
from eventlake.sources.workspace import materialize, materialize_counted

_TABLE_SCHEMAS = {
    "postings": "key BINARY, doc_id BIGINT, change INT",
    "counts": "key BINARY, documents BIGINT, keeper BIGINT, documents_before BIGINT",
    "filters": line_filters.FILTER_SCHEMA,
}


@dataclass(frozen=True)
class LineDedupRules:
    """Thresholds and shard count for line deduplication.

    A line is a duplicate if its key has at least `min_chars` code points and occurs in at least
    `min_documents` documents. The key is the line with ASCII whitespace trimmed and A to Z
    lower-cased. Each shard is processed by one task, so set `shards` high enough that each holds
    only a few million duplicate keys.
    """

    min_chars: int
    min_documents: int
    shards: int


class LineIndex:
    """A line index over a changing set of documents, stored in a single-writer directory.

    A `doc_id` identifies one document: rows with the same id count once, and null is a valid id
    that sorts before all others. Columns other than `doc_id` and `text` are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Open an existing index."""
        self._spark, self._path = spark, path.rstrip("/")
        if not (rules_json := Location(spark, f"{self._path}/rules.json").read_text()):
            raise FileNotFoundError(f"there is no line index in {path}")
        self.rules = LineDedupRules(**json.loads(rules_json))

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        min_chars: int = 20,
        min_documents: int = 3,
        shards: int | None = None,
    ) -> "LineIndex":
        """Create an empty index, by default with four shards per shuffle partition."""
        rules_file = Location(spark, f"{path}/rules.json")
        if rules_file.exists():
            raise FileExistsError(f"there is a line index in {path} already")
        rules = LineDedupRules(
            min_chars, min_documents, shards or 4 * shuffle_partitions(spark)
        )
        rules_file.write_text(json.dumps(asdict(rules)))
        return cls(spark, path)

    def insert(self, docs: DataFrame) -> None:
        """Upsert documents by `doc_id`. Existing documents are replaced, so reruns are idempotent."""
        texts = select_document_texts(docs)
        self._replace(texts, self._lines(texts).select("key", "doc_id"))

    def delete(self, ids: DataFrame) -> None:
        """Delete documents by `doc_id`, as if they had never been inserted."""
        self._replace(ids, create_empty_df(self._spark, "key BINARY, doc_id BIGINT"))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop each duplicate line from all documents except the indexed one with the largest id.

        Returns one row per input row: `doc_id`, the remaining `text`, the original line count
        `n_lines` and the zero-based `dropped` line numbers. A null or empty text counts as one
        empty line, texts and lines are never truncated, and empty input produces an empty result.
        """
        texts = select_document_texts(docs).withColumn("edition", xxhash64("text"))
        filters = self._current("filters", "shard")
        candidates = line_filters.probe_filters(
            self._lines(texts), filters, self.rules.shards
        )
        candidates, num_candidates = materialize_counted(candidates)

        candidate_keys = candidates.groupBy("key").count()
        counts = self._current("counts", "key", among=candidate_keys).join(
            candidate_keys, "key"
        )
        duplicate_keys = materialize(
            counts.filter(col("documents") >= self.rules.min_documents)
        )
        hot_keys = find_hot_keys(duplicate_keys, "key", "count", num_candidates)
        keepers = duplicate_keys.select("key", "keeper")
        lines = lookup_with_hot_keys(
            candidates, keepers, "key", hot_keys, ["doc_id", "line"], "inner"
        )
        lines_to_drop = lines.filter(~col("doc_id").eqNullSafe(col("keeper")))
        dropped_by_doc = lines_to_drop.groupBy("doc_id", "edition").agg(
            collect_set("line").alias("dropped")
        )

        annotated = null_safe_join(
            texts, dropped_by_doc, ["doc_id", "edition"], "left"
        ).select(
            "doc_id",
            split("text", "\n").alias("lines"),
            sort_array(coalesce("dropped", array())).alias("dropped"),
        )
        retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        text = array_join(
            transform(retained_indices, lambda idx: get("lines", idx)), "\n"
        )
        n_lines = size("lines").cast("long").alias("n_lines")
        return annotated.select("doc_id", text.alias("text"), n_lines, "dropped")

    def compact_into(self, path: str) -> "LineIndex":
        """Compact the index into a new directory, dropping the history that slows every read."""
        compacted = LineIndex.create(self._spark, path, **asdict(self.rules))
        postings = self._history("postings").groupBy("key", "doc_id")
        active_postings = (
            postings.agg(F.sum("change").alias("held")).filter("held > 0").drop("held")
        )
        compacted._replace(active_postings, active_postings)
        return compacted

    def _lines(self, texts: DataFrame) -> DataFrame:
        """Explode `text` into lines of at least `min_chars`, each keyed by 128 bits of SHA-256."""
        other_cols = [name for name in texts.columns if name != "text"]
        lines = texts.select(
            *other_cols, posexplode(split("text", "\n")).alias("line", "content")
        )
        trimmed = btrim("content", lit(ASCII_WHITESPACE))
        key = unhex(left(sha2(ascii_lower(trimmed), 256), lit(32))).alias("key")
        return lines.filter(length(trimmed) >= self.rules.min_chars).select(
            *other_cols, "line", key
        )

    def _replace(self, ids: DataFrame, postings: DataFrame) -> None:
        """Replace all postings of the documents in `ids` with `postings` and commit the update."""
        update_dir = f"version={len(self._updates())}/attempt={uuid.uuid4().hex}"

        def write_table(table: str, df: DataFrame) -> DataFrame:
            schema = StructType.fromDDL(_TABLE_SCHEMAS[table])
            output_path = f"{self._path}/{table}/{update_dir}"
            df.select(schema.names).write.parquet(output_path)
            return self._spark.read.schema(schema).parquet(output_path)

        history = filter_by_ids(self._history("postings"), ids, keep=True)
        target_postings = postings.withColumn("wanted", lit(1))
        combined = history.unionByName(target_postings, allowMissingColumns=True)
        change = (
            (zeroifnull(F.max("wanted")) - sum_or_zero("change"))
            .cast("int")
            .alias("change")
        )
        changes = write_table(
            "postings",
            combined.groupBy("key", "doc_id").agg(change).filter("change != 0"),
        )
        counts = write_table("counts", self._recounted(changes))

        is_duplicate = col("documents") >= self.rules.min_documents
        filter_changes = counts.filter(
            is_duplicate != (col("documents_before") >= self.rules.min_documents)
        )
        filter_changes = filter_changes.select(
            "key", when(is_duplicate, 1).otherwise(-1).alias("change")
        )
        unchanged = self._current("counts", "key").join(counts, "key", "left_anti")
        member_keys = unchanged.unionByName(counts).filter(is_duplicate)
        filters = self._current("filters", "shard")
        write_table(
            "filters",
            line_filters.changed_filters(
                filters, filter_changes, member_keys, self.rules.shards
            ),
        )
        Location(self._spark, f"{self._path}/commits/{update_dir}").write_text("")

    def _recounted(self, changes: DataFrame) -> DataFrame:
        added_id, removed_id = (
            when(col("change") == sign, col("doc_id")) for sign in (1, -1)
        )
        deltas = changes.groupBy("key").agg(
            F.sum("change").alias("gained"),
            F.max(added_id).alias("added"),
            F.max(removed_id).alias("gone"),
        )
        previous_counts = self._current("counts", "key", among=changes).drop(
            "documents_before"
        )
        # Search the postings for a new `keeper` only for keys whose current one is removed.
        removals = changes.filter("change < 0").select(
            "key", col("doc_id").alias("keeper")
        )
        orphaned_keys = previous_counts.join(removals, ["key", "keeper"], "left_semi")
        postings = self._history("postings").drop("version").unionByName(changes)
        candidates = postings.join(orphaned_keys, "key", "left_semi").groupBy(
            "key", "doc_id"
        )
        candidates = candidates.agg(F.sum("change").alias("held")).filter("held > 0")
        successors = candidates.groupBy("key").agg(F.max("doc_id").alias("successor"))
        keeper = when(col("gone") == col("keeper"), col("successor"))
        return (
            deltas.join(previous_counts, "key", "left")
            .join(successors, "key", "left")
            .select(
                "key",
                (zeroifnull("documents") + col("gained")).alias("documents"),
                keeper.otherwise(greatest("keeper", "added")).alias("keeper"),
                zeroifnull("documents").alias("documents_before"),
            )
        )

    def _current(
        self, table: str, key_col: str, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row for each key of a table, optionally limited to the keys in `among`."""
        df = self._history(table)
        if among is not None:
            df = df.join(among.select(key_col).distinct(), key_col, "left_semi")
        value_cols = (name for name in df.columns if name not in (key_col, "version"))
        return df.groupBy(key_col).agg(
            *(max_by(name, "version").alias(name) for name in value_cols)
        )

    def _history(self, table: str) -> DataFrame:
        """Read a table's rows from all committed updates, with the `version` of each row."""
        schema = f"{_TABLE_SCHEMAS[table]}, version BIGINT"
        base_path = f"{self._path}/{table}"
        if not (update_dirs := self._updates()):
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(f"{schema}, attempt STRING").option(
            "basePath", base_path
        )
        return reader.parquet(
            *(f"{base_path}/{update_dir}" for update_dir in update_dirs)
        ).drop("attempt")

    def _updates(self) -> list[str]:
        commits = Location(
            self._spark, f"{self._path}/commits/version=*/attempt=*"
        ).matches()
        return [commit.rpartition("/commits/")[2] for commit in commits]
