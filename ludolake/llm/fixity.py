"""Integrity checks for WARC archive replicas using Merkle trees.

Records that start in the same offset range are hashed in order into a leaf, and adjacent nodes are hashed into their
parent. Replicas are compared from the root down, descending only into mismatched subtrees.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.llm.warc import SOUND, list_file_spans, list_spans
from ludolake.operators.shape import union_labelled
from ludolake.operators.skew import lookup_join
from ludolake.runtime import checkpointed, materialize_as_parquet

_BALANCED_TREE_BYTES = 2**31
_ROOT_WIDTH = 2**63 - 1
_NODE_KEY = ["archive", "node"]


@dataclass(frozen=True)
class MerkleTreeShape:
    """Tree dimensions: each leaf covers `range_bytes` of offsets and each internal node up to `fan_out` children.

    All trees have the same height, so the root has more children for archives larger than 2 GiB.
    """

    range_bytes: int = 2**16
    fan_out: int = 32

    @property
    def widths(self) -> list[int]:
        """The number of child positions a node covers at each level, from the leaves to the root."""
        height = math.ceil(
            round(math.log(_BALANCED_TREE_BYTES / self.range_bytes, self.fan_out), 9)
        )
        return [self.range_bytes, *[self.fan_out] * (height - 1), _ROOT_WIDTH]


def _parent_node(width: int) -> Column:
    return F.expr(f"node div {width}")


def build_merkle_levels(
    spans: DataFrame, shape: MerkleTreeShape = MerkleTreeShape()
) -> list[DataFrame]:
    """Return one DataFrame per level, from spans to roots, with `replica`, `archive`, `node`, `digest` and counts."""
    is_valid = (F.col("state") == SOUND).cast("long")
    counts = {"n_records": is_valid, "n_damaged": 1 - is_valid}
    # Records in the same gzip member share its offset, so add the decompressed offset to distinguish them.
    position = F.col("offset") + F.coalesce("inflated_offset", F.lit(0))
    levels = [
        spans.withColumns(
            {"node": position, "digest": F.lower(F.hex("sha256")), **counts}
        )
    ]
    children = F.sort_array(
        F.collect_set(F.struct("node", "digest", "n_records", "n_damaged"))
    ).alias("children")
    serialized = F.array_join(
        F.transform(
            "children", lambda child: F.concat_ws(":", child.node, child.digest)
        ),
        " ",
    )
    sums = [
        F.aggregate(
            f"children.{name}", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias(name)
        for name in ("n_records", "n_damaged")
    ]
    for height, width in enumerate(shape.widths):
        grouped = (
            levels[-1]
            .groupBy("replica", "archive", _parent_node(width).alias("parent"))
            .agg(children)
        )
        digest = F.sha2(F.concat(F.lit(f"{height} "), serialized), 256).alias("digest")
        levels.append(
            checkpointed(
                grouped.select(
                    "replica", "archive", F.col("parent").alias("node"), digest, *sums
                )
            )
        )
    return levels


def find_mismatched_spans(
    levels: list[DataFrame], n_replicas: int, shape: MerkleTreeShape = MerkleTreeShape()
) -> DataFrame:
    """Traverse the trees from the roots and return the spans under leaves that differ between replicas."""
    frontier = levels[-1]
    for child_level, width in zip(levels[-2::-1], reversed(shape.widths)):
        mismatched = (
            _compare_nodes(frontier, n_replicas)
            .filter("NOT agree")
            .selectExpr("archive", "node AS parent")
        )
        frontier = child_level.withColumn("parent", _parent_node(width)).join(
            mismatched, ["archive", "parent"], "semi"
        )
    return frontier


def _compare_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    all_match = (F.count("*") == n_replicas) & (F.size(F.collect_set("digest")) == 1)
    return nodes.groupBy(*_NODE_KEY).agg(all_match.alias("agree"))


def _diagnose_spans(spans: DataFrame, replica_names: list[str]) -> DataFrame:
    """Classify mismatched spans. Matching by hash avoids flagging records that corruption has only shifted."""
    detail_cols = ("offset", "inflated_offset", "length", "record_id", "target_uri")
    copies_by_digest = spans.groupBy("archive", "digest", "state").agg(
        F.sort_array(F.collect_set(F.struct("replica", *detail_cols))).alias("copies")
    )
    missing_replicas = F.array_except(F.lit(replica_names), "copies.replica")
    under_replicated = checkpointed(
        copies_by_digest.withColumn("lacking", missing_replicas).filter(
            F.size("lacking") > 0
        )
    )
    is_valid = F.col("state") == SOUND
    is_tied = is_valid & (2 * F.size("lacking") == len(replica_names))
    tied_replicas = under_replicated.filter(is_tied).select(
        "archive", F.explode("copies.replica").alias("holder")
    )
    with_ties = lookup_join(
        under_replicated,
        tied_replicas.groupBy("archive").agg(F.collect_set("holder").alias("rivals")),
        "archive",
    )
    is_disputed = is_tied & F.arrays_overlap("lacking", "rivals")
    is_repairable = (
        is_valid & (2 * F.size("lacking") <= len(replica_names)) & ~is_disputed
    )

    def build_finding(
        copy: Column, replica: Column, finding_type: Column, repair_from: Column
    ) -> Column:
        return (
            copy.withField("replica", replica)
            .withField("finding", finding_type)
            .withField("repair_from", repair_from)
        )

    source = F.col("copies")[0]
    error_type = (
        F.when(is_disputed, "disputed")
        .when(is_valid, "outvoted")
        .otherwise(F.col("state"))
    )
    missing = F.transform(
        "lacking",
        lambda replica: build_finding(
            source, replica, F.lit("missing"), source.replica
        ),
    )
    unexpected = F.transform(
        "copies",
        lambda copy: build_finding(
            copy, copy.replica, error_type, F.lit(None).cast("string")
        ),
    )
    return with_ties.select(
        "archive", F.inline(F.when(is_repairable, missing).otherwise(unexpected))
    )


def _audit_spans(
    spans_by_replica: Mapping[str, DataFrame], shape: MerkleTreeShape
) -> DataFrame:
    replica_names = list(spans_by_replica)
    levels = build_merkle_levels(
        materialize_as_parquet(
            union_labelled(spans_by_replica, "replica"), "archive-spans"
        ),
        shape,
    )
    findings = _diagnose_spans(
        find_mismatched_spans(levels, len(replica_names), shape), replica_names
    )
    expected = _compare_nodes(levels[-1], len(replica_names)).select(
        "archive", "agree", F.explode(F.lit(replica_names)).alias("replica")
    )
    report = expected.join(levels[-1], ["archive", "replica"], "left").join(
        findings, ["archive", "replica"], "left"
    )
    return report.fillna(0, ["n_records", "n_damaged"]).selectExpr(
        "archive",
        "replica",
        "digest AS root_sha256",
        "agree AS roots_agree",
        "n_records",
        "n_damaged",
        "finding",
        "offset",
        "length",
        "record_id",
        "target_uri",
        "repair_from",
        "inflated_offset",
    )


def audit_replicas(
    replicas: Mapping[str, DataFrame], shape: MerkleTreeShape = MerkleTreeShape()
) -> DataFrame:
    """Compare named replicas, each a table of `(archive, content)`, and report corrupt or inconsistent records.

    Returns one row per `archive`, `replica` and `finding` (null if there are none), with `root_sha256` (null if the
    file is missing), `roots_agree`, `n_records` (valid records) and `n_damaged` (corrupt spans). A finding includes
    the `Span` fields `offset`, `length`, `record_id`, `target_uri` and `inflated_offset`, and is one of:

    - `unreadable` or `bad_digest`: bytes in this replica cannot be parsed as a record, or fail the digest check.
    - `missing`: a valid record present in at least half of the replicas. The offset refers to `repair_from`.
    - `disputed`: a valid record present in exactly half, while one of the others has a different such record in the
      same archive. Neither version has a majority, so there is no `repair_from`.
    - `outvoted`: a valid record absent from most replicas.

    Mismatched roots with no findings mean the same records are reordered or duplicated. Corruption common to all
    replicas appears only in `n_damaged`. Null or empty files are unreadable, and duplicate rows count once.
    """
    return _audit_spans(
        {name: list_spans(archives) for name, archives in replicas.items()}, shape
    )


def audit_folders(
    spark: SparkSession,
    folders: Mapping[str, str],
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Audit replicas stored in named folders, with the same output as `audit_replicas`. Files can be any size."""
    return _audit_spans(
        {name: list_file_spans(spark, folder) for name, folder in folders.items()},
        shape,
    )
