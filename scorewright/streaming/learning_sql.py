"""DuckDB reference queries for the exact final results of :mod:`scorewright.streaming.learning`."""

from scorewright.plans.features_sql import scaler
from scorewright.plans.training_sql import MULTINOMIAL_BAYES_FIT
from scorewright.sources.catalog_sql import SNAPSHOTS

SNAPSHOT_SCALER = f"WITH {SNAPSHOTS} {scaler('complete_snapshots', 'customer_feed')}"

UPDATED_BAYES_MODEL = MULTINOMIAL_BAYES_FIT
