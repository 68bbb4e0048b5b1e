"""Resumable end-to-end pipeline from raw reports to an evaluated random forest."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cellweek.errors import StageError
from cellweek.plans import features, hotspots, ingest, lineage, training
from cellweek.sources.inputs import create_small_dataframe
from cellweek.sources.workspace import Workspace

log = logging.getLogger("cellweek")

STAGES = {
    ingest.clean_incidents: lineage.CLEAN,
    hotspots.label_incidents: lineage.LABELLED,
    features.build_feature_table: lineage.FEATURES,
    training.fit_feature_encoder: lineage.ENCODER,
    training.train_random_forest: lineage.FOREST,
    training.forest_feature_importances: lineage.IMPORTANCES,
}


def run_all_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, label, build features, encode, train and rank feature importances, resuming any interrupted run.

    Each stage reads its upstream outputs from ``out_dir`` and is marked complete only after all its own
    outputs are written. Completed stages are skipped unless the raw reports or an upstream stage changed.
    """
    workspace = Workspace(spark, out_dir)
    pipeline_lineage = lineage.Lineage(workspace, data_dir)
    summary_rows = []
    for position, (stage, output) in enumerate(STAGES.items(), 1):
        stage_name = stage.__name__
        completion_marker = workspace.document(f"stages/{stage_name}")
        if pipeline_lineage.is_current(output, completion_marker):
            log.info("stage %s has finished before and is skipped", stage_name)
        else:
            try:
                completion_marker.write(
                    {"row_count": stage(spark, data_dir, workspace.path).count()},
                    pipeline_lineage.stamp(output),
                )
            except Exception as exc:
                raise StageError(stage_name, exc) from exc
        auc = None
        if stage is training.train_random_forest:
            auc = workspace.document("random_forest_metrics").read()["roc_auc"]
        summary_rows.append(
            (stage_name, position, completion_marker.read()["row_count"], auc)
        )
    return create_small_dataframe(
        spark,
        summary_rows,
        "stage string, position int, row_count bigint, roc_auc double",
    )
