"""Test ingestion in a separate Spark process whose heap is smaller than its single input file."""

import json
import os
import random
import subprocess
import sys
import zlib
from pathlib import Path

from ludolake.session import build_session
from ludolake.streaming import append
from tests.test_streaming import delete_last_commit

HEAP_MB = 512
NUM_RECORDS = 280_000
SMALL_HEAP_CONF = {
    "spark.driver.memory": f"{HEAP_MB}m",
    "spark.sql.shuffle.partitions": "8",
    # Each Parquet writer buffers a row group; four at the default 128 MB would exhaust this heap.
    "spark.hadoop.parquet.block.size": str(16 * 2**20),
}


def ingest_with_simulated_crash(source_dir: str, target_dir: str) -> list[int]:
    spark = build_session("local[4]", SMALL_HEAP_CONF)
    append.ingest_polls(spark, source_dir, target_dir, form="csv").awaitTermination()
    delete_last_commit(Path(target_dir))
    append.ingest_polls(spark, source_dir, target_dir, form="csv").awaitTermination()
    ingested_df = append.read_ingested_polls(spark, target_dir)
    return list(
        ingested_df.selectExpr(
            "count(*)", "count(DISTINCT id)", "sum(crc32(concat(id, title)))"
        ).first()
    )


def test_poll_file_larger_than_heap_is_ingested_exactly_once(tmp_path):
    poll_path = tmp_path / "arrivals" / "streams12052022040000.csv"
    rng = random.Random(0)
    checksum = 0
    poll_path.parent.mkdir()
    with poll_path.open("w", encoding="utf-8") as file:
        file.write("id,title,viewer_count\n")
        for record_id in range(NUM_RECORDS):
            # Synthetic multiline title whose second line looks like a CSV record.
            title = f'{rng.randbytes(1000).hex()}\n{record_id},"é",7'
            checksum += zlib.crc32(f"{record_id}{title}".encode())
            file.write('{},"{}",1\n'.format(record_id, title.replace('"', '""')))
    assert poll_path.stat().st_size > HEAP_MB * 2**20

    command = [sys.executable, "-m", __name__, poll_path.parent, tmp_path / "master"]
    env = {
        name: value
        for name, value in os.environ.items()
        if name != "PYSPARK_SUBMIT_ARGS"
    }
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        env=env,
        capture_output=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr.decode()
    assert json.loads(result.stdout.splitlines()[-1]) == [
        NUM_RECORDS,
        NUM_RECORDS,
        checksum,
    ]


if __name__ == "__main__":
    print(json.dumps(ingest_with_simulated_crash(*sys.argv[1:])))
