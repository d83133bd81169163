"""Seeded sampling by a hash of each row's ids, so results don't depend on row order or retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.operators.graph import out_degree
from acquaint.plans.joins import lookup_join
from acquaint.plans.lineage import checkpoint
from acquaint.plans.ordering import top_per_group

DEFAULT_SEED = 1


def sample_friends(
    friends: DataFrame, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``count`` arcs per ``src``, uniformly and without replacement."""
    require_positive(count=count)
    hashed_arcs = friends.selectExpr(
        "src", "dst", f"xxhash64({int(seed)}L, src, dst) AS lot"
    )
    return top_per_group(hashed_arcs, ["src"], ["lot", "dst"], count).select(
        "src", "dst"
    )


def sample_friend_lists(
    friends: DataFrame, size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` friends per user, each with a ``weight`` that keeps sums unbiased."""
    friends = checkpoint(friends)
    sampled = sample_friends(friends, size, seed).join(out_degree(friends), "src")
    return sampled.selectExpr(
        "src AS user_id",
        "dst AS friend_id",
        "degree",
        f"degree / least(degree, {size}) AS weight",
    )


def holdout_split(
    friends: DataFrame,
    n_users: int = 100,
    n_hidden: int = 5,
    min_friends: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Label each arc of a symmetric graph with its ``usage``: train, test or withheld.

    Samples ``n_users`` users with at least ``min_friends`` friends and holds out ``n_hidden`` arcs
    of each for testing. The reverse arcs are withheld to prevent leakage into the training set.
    """
    require_positive(n_users=n_users, n_hidden=n_hidden)
    friends = checkpoint(friends)
    eligible = out_degree(friends).where(f"degree >= {max(min_friends, n_hidden)}")
    test_users = eligible.orderBy(F.expr(f"xxhash64({int(seed)}L, src)"), "src").limit(
        n_users
    )
    test_arcs = sample_friends(
        lookup_join(friends, test_users, ["src"], "left_semi"), n_hidden, seed
    )
    usage_labels = (
        test_arcs.selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (src, dst, is_test)"
        )
        .groupBy("src", "dst")
        .agg(F.expr("if(bool_or(is_test), 'test', 'withheld') AS usage"))
    )
    return lookup_join(friends, usage_labels, ["src", "dst"], "left").fillna(
        "train", ["usage"]
    )
