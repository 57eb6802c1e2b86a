"""stageflow: promote staged records into a curated table with Spark.

Operators backfill a column from the latest matching lookup value, clamp
implausible future dates, audit and remove NUL characters, conform rows to a
target schema, append them, reconcile row counts and purge the staging data
only once the load is verified. The same steps run as one batch job or
incrementally with Structured Streaming.
"""

from stageflow.plans.promotion import PromotionReport, promote, rewrite_staging
from stageflow.session import build_session
from stageflow.sources.tables import LeadTables

__version__ = "0.1.0"

__all__ = ["LeadTables", "PromotionReport", "build_session", "promote", "rewrite_staging"]
