"""Synthetic documents and shared test helpers."""

import random
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "address",
    "block",
    "bucket",
    "class_id",
    "content",
    "doc",
    "features",
    "fingerprint",
    "fold",
    "host",
    "kept",
    "key",
    "length",
    "line",
    "lines",
    "n_links",
    "n_words",
    "offset",
    "path",
    "probability",
    "row",
    "rule",
    "score",
    "shard",
    "vector",
    "version",
    "code",
    "components",
    "count",
    "error",
    "integers",
    "part",
    "piece",
    "place",
    "rank",
    "section",
    "segments",
    "size",
    "term",
    "terms",
    "weight",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text from synthetic words of two to five letters."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "w" + str(word_id).translate(str.maketrans("0123456789", "aeioulnrst"))
        for word_id in word_ids
    )


def perturb_text(text: str, n_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def by_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dictionary keyed by the DataFrame's first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    values_by_id = {
        row[df.columns[0]]: tuple(row[name] for name in columns) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to its degree and the minimum ID in its connected component."""
    neighbours = {node: set() for node in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return {node: (len(neighbours[node]), component_ids[node]) for node in neighbours}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def python_steps(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the Python operators in the plans of all actions run in the block."""

    def get_executions() -> dict:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            execution.executionId(): execution
            for execution in map(executions.apply, range(executions.size()))
        }

    previous, operators = get_executions(), []
    yield operators
    plans = [
        execution.physicalPlanDescription()
        for exec_id, execution in get_executions().items()
        if exec_id not in previous
    ]
    assert plans
    operators += re.findall(r"\w*(?:Python|Arrow|Pandas)\w*", "".join(plans))
