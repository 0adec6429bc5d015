"""DuckDB reference SQL for the final results of :mod:`scorewright.streaming.scoring`."""

from scorewright.plans.scoring_sql import LINEAR_SCORES
from scorewright.sources.catalog_sql import SNAPSHOTS

_SCORED_BY_LATEST_MODEL = f"""
    WITH {SNAPSHOTS}, {LINEAR_SCORES},
    scored AS (
        SELECT *, (probability > 0.5)::DOUBLE AS prediction
        FROM scores JOIN snapshots USING (snapshot_id)
        WHERE model_id = (SELECT max(model_id) FROM sound_models))"""

SNAPSHOT_SCORES = f"""
    {_SCORED_BY_LATEST_MODEL}
    SELECT snapshot_id, id, model_id, probability, prediction FROM scored"""

LATEST_SCORES = f"""
    {_SCORED_BY_LATEST_MODEL}
    SELECT id, snapshot_id, probability, prediction
    FROM scored WHERE taken_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY taken_at DESC, snapshot_id DESC) = 1"""
