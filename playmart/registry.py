"""Registry of the functions that can be run by name, grouped by input type."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from playmart.behaviour import growth, listening, sessions
from playmart.behaviour import queries as behaviour_queries
from playmart.estimates import audience as audience_estimates
from playmart.estimates import distributions
from playmart.estimates import queries as estimate_queries
from playmart.models import anomalies, churn, recommendations, rhythms, similarity
from playmart.models import queries as model_queries
from playmart.plans import dimensions, exports, matching
from playmart.plans import queries as plan_queries
from playmart.quality import columns, completeness, keys, matches
from playmart.quality import queries as quality_queries
from playmart.reports import audience, catalogue, charts, payouts, periods
from playmart.reports import queries as report_queries
from playmart.streaming import activity, spells


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


def _public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# Functions that take only an events DataFrame.
ANALYSES = _index_by_name(
    sessions.session_summary,
    sessions.page_transitions,
    growth.active_users,
    growth.cohort_retention,
    growth.conversion_funnel,
    listening.likely_followers,
    listening.flow_rank,
    listening.skip_rates,
    listening.artist_pairs,
    listening.concurrency_peaks,
    dimensions.level_periods,
    completeness.lost_events,
    audience_estimates.artist_listeners,
    distributions.session_quantiles,
    distributions.heavy_songs,
    rhythms.listener_segments,
    similarity.similar_songs,
    similarity.similar_listeners,
    anomalies.abnormal_accounts,
)

# Functions that take events and a cutoff date, and train on the data before the cutoff.
PREDICTIONS = {
    "songs": recommendations.recommend,
    "churn": churn.predict_churn,
    "load": rhythms.forecast_listens,
}

# Functions that take a SparkSession and a dataset directory.
QUERIES = _public_functions(
    plan_queries,
    quality_queries,
    report_queries,
    behaviour_queries,
    estimate_queries,
    model_queries,
)

# Streaming queries over the two JSON source directories and over decoded events, respectively.
FOLDER_STREAMS = {}
EVENT_STREAMS = {
    "hourly": activity.stream_hourly_activity,
    "trending": activity.stream_trending_songs,
    "spells": spells.stream_spells,
}
