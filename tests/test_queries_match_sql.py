"""Tests that every query expressible in SQL matches its DuckDB reference result."""

from acquaint.queries import (
    evaluation,
    feeds,
    jobs,
    neighborhoods,
    recommendations,
    structure,
    text_files,
    walks,
)
from tests.cases import Case, parametrize_cases
from tests.comparison import assert_same_table

STATEMENTS = {
    jobs.connector_recommendation_job: jobs.CONNECTOR_LISTS_SQL,
    jobs.lazy_walk_recommendation_job: jobs.LAZY_WALK_LISTS_SQL,
    jobs.two_hop_count_job: jobs.TWO_HOP_RANKING_SQL,
    jobs.damped_walk_ranking_job: jobs.DAMPED_RANKING_SQL,
    jobs.common_friends_recommendation_job: jobs.COMMON_FRIEND_HITS_SQL,
    jobs.personalized_pagerank_job: jobs.PAGERANK_HITS_SQL,
    jobs.configured_runs_job: jobs.RUN_OUTCOMES_SQL,
    jobs.evaluation_grid_job: jobs.EXPERIMENT_GRID_SQL,
    jobs.score_saved_lists_job: jobs.SAVED_LIST_METRICS_SQL,
    text_files.scan_edges_str: text_files.STRING_EDGES_SQL,
    text_files.scan_edges_int: text_files.INTEGER_EDGES_SQL,
    text_files.scan_truth: text_files.HELDOUT_TOKENS_SQL,
    text_files.scan_id_list: text_files.LEADING_IDS_SQL,
    text_files.load_integer_edges: text_files.COUNTED_EDGES_SQL,
    text_files.reconcile_edge_export_job: text_files.ARC_CHANGES_SQL,
    text_files.index_string_edges: text_files.INDEXED_EDGES_SQL,
    text_files.audit_edge_files: text_files.EDGE_FILE_AUDIT_SQL,
    text_files.load_heldout_sets: text_files.HELDOUT_SETS_SQL,
    text_files.audit_saved_lists: text_files.SAVED_LIST_AUDIT_SQL,
    text_files.export_recommendation_lines: text_files.EXPORTED_LINES_SQL,
    text_files.sink_recommendations: text_files.RESULT_LINES_SQL,
    text_files.sink_eval_summary: text_files.SUMMARY_FIGURES_SQL,
    text_files.sink_id_list: text_files.CANDIDATE_ID_LINES_SQL,
    text_files.sink_candidate_counts: text_files.CANDIDATE_COUNT_LINES_SQL,
    text_files.sink_scores: text_files.BEST_SCORES_SQL,
    neighborhoods.adjacency: neighborhoods.FRIEND_LISTS_SQL,
    neighborhoods.adjacency_lists: neighborhoods.FRIEND_LISTS_WITH_DEGREE_SQL,
    neighborhoods.out_degree: neighborhoods.OUT_DEGREES_SQL,
    neighborhoods.vertex_degree_profile: neighborhoods.DEGREE_PROFILE_SQL,
    neighborhoods.symmetrize_edges: neighborhoods.SYMMETRIC_EDGES_SQL,
    neighborhoods.neighbors_of: neighborhoods.NEIGHBORS_SQL,
    neighborhoods.existing_friends: neighborhoods.EXISTING_FRIENDS_SQL,
    neighborhoods.wedges: neighborhoods.WEDGES_SQL,
    neighborhoods.mutual_friend_sets: neighborhoods.MUTUAL_FRIEND_SETS_SQL,
    neighborhoods.unlinked_pairs: neighborhoods.UNLINKED_PAIRS_SQL,
    neighborhoods.pairs_of_user: neighborhoods.TARGET_PAIRS_SQL,
    neighborhoods.explode_mutuals: neighborhoods.MUTUAL_CANDIDATES_SQL,
    neighborhoods.count_candidates: neighborhoods.CANDIDATE_COUNTS_SQL,
    neighborhoods.target_mutual_friends: neighborhoods.TARGET_MUTUAL_FRIENDS_SQL,
    neighborhoods.two_hop: neighborhoods.TWO_HOP_SQL,
    neighborhoods.exclude_friends: neighborhoods.NON_FRIEND_CANDIDATES_SQL,
    neighborhoods.pair_link_features: neighborhoods.LINK_FEATURES_SQL,
    neighborhoods.similar_friend_lists: neighborhoods.SIMILAR_LISTS_SQL,
    recommendations.sort_by_score: recommendations.SORTED_SCORES_SQL,
    recommendations.top_k: recommendations.HIGHEST_SCORES_SQL,
    recommendations.top_k_per_user: recommendations.MODEL_LISTS_SQL,
    recommendations.global_score_ranking: recommendations.SCORE_PERCENTILES_SQL,
    recommendations.recommend_connectors: recommendations.CONNECTORS_SQL,
    recommendations.recommend_friends_of_friends: recommendations.FRIENDS_OF_FRIENDS_SQL,
    recommendations.recommend_common_friends: recommendations.COMMON_FRIENDS_SQL,
    recommendations.strongest_missing_links: recommendations.MISSING_LINKS_SQL,
    recommendations.recommend_adamic_adar: recommendations.ADAMIC_ADAR_SQL,
    recommendations.recommend_three_hop_paths: recommendations.THREE_HOP_PATHS_SQL,
    recommendations.recommend_with_fallback: recommendations.FALLBACK_LISTS_SQL,
    recommendations.explain_recommendations: recommendations.EXPLANATIONS_SQL,
    recommendations.reciprocal_recommendations: recommendations.RECIPROCAL_PAIRS_SQL,
    walks.seed_ranks: walks.SEED_RANKS_SQL,
    walks.rank_contributions: walks.CONTRIBUTIONS_SQL,
    walks.sum_contributions: walks.RECEIVED_SCORES_SQL,
    walks.damp_scores: walks.DAMPED_SCORES_SQL,
    walks.lazy_walk_step: walks.FIRST_LAZY_STEP_SQL,
    walks.spread_scores_one_step: walks.PROPAGATED_SCORES_SQL,
    walks.recommend_lazy_walk: walks.LAZY_WALK_SQL,
    walks.pruned_lazy_walk: walks.PRUNED_LAZY_WALK_SQL,
    walks.recommend_ppr: walks.PERSONALIZED_PAGERANK_SQL,
    walks.pagerank_threshold_report: walks.THRESHOLD_REPORT_SQL,
    walks.weighted_personalized_pagerank: walks.WEIGHTED_PAGERANK_SQL,
    walks.rank_damped_walk: walks.DAMPED_RANKINGS_SQL,
    walks.recommend_hybrid: walks.FUSED_RANKS_SQL,
    walks.pagerank_parameter_sweep: walks.PARAMETER_SWEEP_SQL,
    walks.global_pagerank: walks.GLOBAL_PAGERANK_SQL,
    evaluation.truth_sets: evaluation.TRUTH_SETS_SQL,
    evaluation.mark_hits: evaluation.MARKED_LISTS_SQL,
    evaluation.eval_counts: evaluation.SPLIT_COUNTS_SQL,
    evaluation.precision_recall: evaluation.PRECISION_RECALL_SQL,
    evaluation.evaluate_recommender: evaluation.COMMON_FRIEND_METRICS_SQL,
    evaluation.evaluate_grid: evaluation.RECOMMENDER_GRID_SQL,
    evaluation.evaluate_scored_models: evaluation.MODEL_GRID_SQL,
    evaluation.ranking_quality_metrics: evaluation.RANKING_QUALITY_SQL,
    evaluation.compare_models_per_user: evaluation.HEAD_TO_HEAD_SQL,
    evaluation.recommendation_exposure: evaluation.EXPOSURE_SQL,
    evaluation.accuracy_by_degree: evaluation.ACCURACY_BY_DEGREE_SQL,
    evaluation.temporal_backtest: evaluation.BACKTEST_SQL,
    evaluation.closure_rate_by_mutual_friends: evaluation.CLOSURE_RATES_SQL,
    evaluation.audit_holdout_leaks: evaluation.HOLDOUT_LEAKS_SQL,
    structure.triangle_counts: structure.TRIANGLE_COUNTS_SQL,
    structure.mutual_friends_when_added: structure.MUTUAL_FRIENDS_WHEN_ADDED_SQL,
    structure.connected_components: structure.COMPONENTS_SQL,
    structure.friend_circles: structure.FRIEND_CIRCLES_SQL,
    structure.degrees_of_separation: structure.SEPARATION_SQL,
    structure.label_propagation_communities: structure.COMMUNITIES_SQL,
    structure.target_communities: structure.LOCAL_COMMUNITIES_SQL,
    feeds.merge_link_events: feeds.MERGED_EDGES_SQL,
    feeds.link_history: feeds.LINK_PERIODS_SQL,
    feeds.links_as_of: feeds.PAST_LINKS_SQL,
    feeds.replay_suggestion_log_job: feeds.REPLAYED_SUGGESTIONS_SQL,
    feeds.refresh_recommendations: feeds.CHANGED_RECOMMENDATIONS_SQL,
    feeds.stream_edge_files: feeds.INGESTED_DEGREES_SQL,
    feeds.stream_confirmed_friendships: feeds.CONFIRMED_FRIENDSHIPS_SQL,
    feeds.stream_mutual_friend_counts: feeds.MUTUAL_FRIEND_COUNTS_SQL,
    feeds.stream_serve_requests: feeds.ANSWERS_SQL,
    feeds.stream_suggestion_conversions: feeds.CONVERSIONS_SQL,
    feeds.stream_link_activity: feeds.HOURLY_ACTIVITY_SQL,
    feeds.stream_trending_users: feeds.TRENDING_USERS_SQL,
    feeds.stream_listing_bursts: feeds.LISTING_SESSIONS_SQL,
}

# One query for each operator that has an alternative strategy for very large or skewed tables.
SCALE_SENSITIVE = [
    neighborhoods.mutual_friend_sets,
    neighborhoods.pair_link_features,
    neighborhoods.similar_friend_lists,
    recommendations.recommend_friends_of_friends,
    recommendations.recommend_common_friends,
    recommendations.recommend_adamic_adar,
    recommendations.recommend_three_hop_paths,
    recommendations.recommend_with_fallback,
    recommendations.strongest_missing_links,
    jobs.personalized_pagerank_job,
    walks.recommend_lazy_walk,
    walks.pruned_lazy_walk,
    walks.recommend_hybrid,
    walks.rank_damped_walk,
    walks.global_pagerank,
    evaluation.temporal_backtest,
    evaluation.closure_rate_by_mutual_friends,
    structure.connected_components,
    structure.friend_circles,
    structure.degrees_of_separation,
    structure.label_propagation_communities,
    structure.target_communities,
    feeds.replay_suggestion_log_job,
]

# Queries that are iterative or have data-dependent control flow, and so could fail on empty input.
PARAMETERIZED_QUERIES = [
    jobs.lazy_walk_recommendation_job,
    jobs.configured_runs_job,
    text_files.export_recommendation_lines,
    walks.global_pagerank,
    structure.degrees_of_separation,
    structure.target_communities,
    feeds.replay_suggestion_log_job,
    feeds.merge_link_events,
    feeds.stream_edge_files,
]

CASES = [
    *(Case(query, "odd", as_cluster=True) for query in SCALE_SENSITIVE),
    *(
        Case(query, dataset)
        for query in reversed(STATEMENTS)
        for dataset in ("dirty", "odd")
    ),
    *(Case(query, "empty") for query in PARAMETERIZED_QUERIES),
]


@parametrize_cases(CASES)
def test_query_matches_reference_sql(outcome):
    expected = outcome.database.sql(STATEMENTS[outcome.case.query]).to_arrow_table()
    assert expected.num_rows or outcome.case.data == "empty"
    assert_same_table(outcome.table, expected)
