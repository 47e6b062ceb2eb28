"""Checkpointing of corpus pipeline stages, so that a run can be inspected and resumed.

Each stage writes its output to a new directory and then publishes a manifest,
``<number>-<name>.json``, with the directory name, schema and row count. A stage is complete only
once its manifest exists, so partial writes are never read and no cleanup is required.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.sources.storage import Folder

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, data_dir: str, output_dir: str
) -> DataFrame:
    """Run each stage on the previous stage's checkpointed output and return the final output.

    Stages already completed in ``output_dir`` are skipped, so the tables in ``data_dir`` must not
    change between runs. Raises ``ValueError`` if ``output_dir`` was initialised with a different
    ``data_dir`` or different stages.
    """
    spark = docs.sparkSession
    output = Folder(spark, output_dir)
    _claim_output_dir(
        output,
        {"data_dir": str(data_dir).rstrip("/"), "stages": [name for name, _ in stages]},
    )
    for number, (name, stage) in enumerate(stages, start=1):
        stage_id = f"{number}-{name}"
        if not output.exists(f"{stage_id}.json"):
            _write_stage_output(stage(spark, docs, data_dir), output, stage_id)
        manifest = json.loads(output.read_text(f"{stage_id}.json"))
        location = f"{output.uri}/{manifest['folder']}"
        log.info("%s left %d rows in %s", name, manifest["rows"], location)
        docs = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            location
        )
    return docs


def _claim_output_dir(output: Folder, run_config: dict) -> None:
    if not output.exists("run.json"):
        output.publish_text("run.json", json.dumps(run_config))
    if (stored_config := json.loads(output.read_text("run.json"))) != run_config:
        raise ValueError(f"{output.uri} belongs to another run: {stored_config}")


def _write_stage_output(df: DataFrame, output: Folder, stage_id: str) -> None:
    folder = f"{stage_id}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{output.uri}/{folder}")
    n_rows = (
        df.sparkSession.read.schema(df.schema).parquet(f"{output.uri}/{folder}").count()
    )
    manifest = {"folder": folder, "rows": n_rows, "schema": df.schema.jsonValue()}
    output.publish_text(f"{stage_id}.json", json.dumps(manifest))
