"""Replay stored rows as a file stream to run a streaming job over a historical crawl."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlprep.storage import files
from crawlprep.storage.workspace import Workspace
from crawlprep.streaming.sources import stream_fetches, stream_lines

NUM_REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Playback:
    """Unmodified rows staged in ``held`` as file batches (waves), and a stream over ``inbox``."""

    workspace: Workspace
    held: str
    inbox: str
    stream: DataFrame

    @classmethod
    def of_rows(cls, workspace: Workspace, df: DataFrame) -> "Playback":
        """Stage rows as Parquet, assigned round-robin so each wave has early and late rows."""
        staging_dir, input_dir = _create_replay_dirs(workspace)
        wave = F.pmod(F.monotonically_increasing_id(), F.lit(NUM_REPLAY_BATCHES))
        df.withColumn("wave", wave).write.partitionBy("wave").parquet(staging_dir)
        files_per_batch = _get_files_per_batch(
            workspace, files.join(staging_dir, "*/part-*")
        )
        stream = stream_fetches(workspace.spark, input_dir, df.schema, files_per_batch)
        return cls(workspace, staging_dir, input_dir, stream)

    @classmethod
    def of_lines(cls, workspace: Workspace, lines: DataFrame) -> "Playback":
        """Stage ``file_name`` and ``line`` rows as text files.

        Each source file becomes a directory of part files, so a large file is not written by a
        single task. The directory name is the hex-encoded file name, which is safe on any file
        system.
        """
        staging_dir, input_dir = _create_replay_dirs(workspace)
        staged_df = lines.select(
            F.pmod(F.xxhash64("file_name"), F.lit(NUM_REPLAY_BATCHES)).alias("wave"),
            F.concat(F.lit("x"), F.hex("file_name")).alias("drop"),
            "line",
        )
        staged_df.write.partitionBy("wave", "drop").text(staging_dir)
        files_per_batch = _get_files_per_batch(
            workspace, files.join(staging_dir, "*/*/part-*")
        )
        hex_name = F.regexp_extract("_metadata.file_path", r"/drop=x(\w*)/[^/]*$", 1)
        stream = stream_lines(
            workspace.spark,
            input_dir,
            files_per_batch,
            F.unhex(hex_name).cast("string"),
        )
        return cls(workspace, staging_dir, input_dir, stream)

    def release(self, waves: Iterable[int]) -> None:
        """Move each given wave into the input directory, all of its files at once."""
        for wave in waves:
            wave_dir = files.join(self.held, f"wave={wave}")
            if files.exists(self.workspace.spark, wave_dir):
                self.workspace.move(wave_dir, files.join(self.inbox, f"wave-{wave}"))


def _create_replay_dirs(workspace: Workspace) -> tuple[str, str]:
    feed_name = files.generate_unique_name("feed")
    staging_dir = workspace.path(feed_name, "held")
    input_dir = workspace.path(feed_name, "inbox")
    workspace.make_folder(input_dir)
    return staging_dir, input_dir


def _get_files_per_batch(workspace: Workspace, pattern: str) -> int:
    return max(
        1,
        math.ceil(
            files.count_glob_matches(workspace.spark, pattern) / NUM_REPLAY_BATCHES
        ),
    )


def replay_with_restart(
    start_query: Callable[[], StreamingQuery], *playbacks: Playback
) -> None:
    """Run a query on the first wave, then restart it from its checkpoint for the remaining waves."""
    for waves in (range(1), range(1, NUM_REPLAY_BATCHES)):
        for playback in playbacks:
            playback.release(waves)
        start_query().awaitTermination()
