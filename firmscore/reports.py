"""Queries available to the `report` command, keyed by name."""

from __future__ import annotations

from firmscore.jobs import refresh
from firmscore.model import (
    backtest,
    dataset,
    diagnostics,
    evaluation,
    explanations,
    splits,
)
from firmscore.plans import (
    audits,
    cleaning,
    features,
    history,
    identity,
    investments,
    labels,
    lookups,
    name_matching,
    profile,
    sketches,
    statistics,
)

_QUERIES = (
    cleaning.clean_registry,
    cleaning.clean_changes,
    cleaning.clean_contacts,
    cleaning.newest_registry_rows,
    cleaning.registry_rejects,
    profile.company_profile,
    profile.company_profile_by_name,
    profile.record_counts,
    lookups.prepare_lookups,
    lookups.lookup_classes,
    lookups.area_names,
    lookups.unmatched_lookup_values,
    features.company_features,
    features.company_features_by_name,
    features.features_as_of,
    features.company_age,
    features.operating_state_codes,
    features.capital_classes,
    features.company_type_groups,
    features.contact_flags,
    features.customs_codes,
    features.court_default_codes,
    labels.parse_labels,
    labels.label_audit,
    audits.collection_times,
    audits.missing_value_profile,
    audits.code_book,
    audits.cleaning_audit,
    audits.join_audit,
    audits.join_mode_differences,
    audits.recrawl_list,
    identity.identity_conflicts,
    identity.vanished_companies,
    identity.orphan_records,
    identity.identity_clusters,
    identity.shared_contacts,
    name_matching.fuzzy_name_matches,
    history.registry_history,
    history.state_transitions,
    history.change_activity,
    investments.investment_links,
    investments.investee_risk,
    investments.investment_groups,
    investments.default_distance,
    statistics.feature_summary,
    statistics.feature_drift,
    statistics.segment_rollup,
    sketches.approx_key_counts,
    sketches.approx_industry_quantiles,
    sketches.heavy_keys,
    dataset.training_set,
    dataset.scaling_statistics,
    dataset.scoring_matrix,
    splits.holdout_split,
    evaluation.baseline_metrics,
    evaluation.feature_correlations,
    evaluation.holdout_predictions,
    evaluation.out_of_fold_predictions,
    evaluation.model_comparison,
    evaluation.parameter_search,
    diagnostics.boosting_curve,
    diagnostics.feature_importance,
    diagnostics.error_by_segment,
    diagnostics.score_calibration,
    diagnostics.score_ranking,
    explanations.score_explanations,
    backtest.score_backtest,
    refresh.registry_upsert,
    refresh.feature_refresh,
    refresh.score_refresh,
)

REPORTS = {query.__name__: query for query in _QUERIES}
