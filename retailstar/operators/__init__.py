"""General DataFrame operators the models are built from."""

from retailstar.operators.latest import latest_per_key
from retailstar.operators.periods import collapse_periods
from retailstar.operators.checks import check_not_null, check_relationships, check_unique, run_checks
from retailstar.operators.profile import grain_profile
from retailstar.operators.sample import stratified_sample

__all__ = [
    "check_not_null",
    "check_relationships",
    "check_unique",
    "collapse_periods",
    "grain_profile",
    "latest_per_key",
    "run_checks",
    "stratified_sample",
]
