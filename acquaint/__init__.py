"""Friend recommendation on large social graphs, built on Spark DataFrames."""

from acquaint.operators.evaluation import evaluate_grid, evaluate_recommender
from acquaint.operators.graph import confirmed_friendships, friendships
from acquaint.operators.recommenders import (
    recommend_adamic_adar,
    recommend_common_friends,
    recommend_connectors,
    recommend_friends_of_friends,
    recommend_with_fallback,
)
from acquaint.operators.three_hops import recommend_three_hop_paths
from acquaint.plans.lineage import Workspace
from acquaint.session import build_session
from acquaint.walks.damped import rank_damped_walk

__version__ = "0.1.0"

__all__ = [
    "Workspace",
    "build_session",
    "confirmed_friendships",
    "evaluate_grid",
    "evaluate_recommender",
    "friendships",
    "rank_damped_walk",
    "recommend_adamic_adar",
    "recommend_common_friends",
    "recommend_connectors",
    "recommend_friends_of_friends",
    "recommend_three_hop_paths",
    "recommend_with_fallback",
]
