import os
import time

import pyarrow.parquet as pq
import pytest

from tests.support import make_source_df


class StreamingJobHarness:
    """Manages the landing and output directories of a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir / "landing"
        self.output = base_dir / "output"
        self.folder.mkdir()
        self._clock = int(time.time()) - 1000

    def deliver(self, table, *batches):
        """Write one landing file per list of rows, with increasing modification times."""
        for rows in batches:
            self._clock += 1
            path = self.folder / f"{self._clock}.parquet"
            pq.write_table(make_source_df(self.spark, table, rows).toArrow(), path)
            os.utime(path, (self._clock, self._clock))

    def run(self, job, **options):
        """Start or restart the job, processing one file per micro-batch."""
        return job(
            self.spark, str(self.folder), str(self.output), files_per_batch=1, **options
        )

    def forget_last_commit(self):
        """Delete each checkpoint's last commit to simulate a crash between write and commit."""
        for commits_dir in self.output.glob("checkpoints/*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def landing(spark, tmp_path, new_york_session):
    return StreamingJobHarness(spark, tmp_path)
