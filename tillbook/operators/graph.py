"""Connected components and PageRank on an undirected graph given as a DataFrame of edges.

Neighbours are aggregated, never collected, so a hub causes no more skew than any other hot key.
Each iteration is staged, which truncates lineage and limits recomputation after executor loss.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.errors import ConvergenceError
from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.operators.joins import join_lookup
from tillbook.operators.partitioning import task_count
from tillbook.storage.scratch import IterationScope, stage, stage_with_size

DAMPING = 0.85
LINKS_PER_SALT = 1_000_000
_ENDS = ("node", "neighbour")
_SENDER = ["neighbour", "salt"]
# A task streams its links and keeps one sum per node, so this many links count as one typical row.
# More links per task also means more map-side aggregation before the shuffle.
_LINKS_PER_ROW = 10


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each (``a``, ``b``) edge into two directed (``node``, ``neighbour``) links."""
    return edges.selectExpr(
        "* EXCEPT (a, b)", "stack(2, a, b, b, a) AS (node, neighbour)"
    )


def smallest_neighbours(links: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` with the lowest-hash node among itself and its neighbours."""
    node_key, neighbour_key = (
        f"(xxhash64({seed}, {endpoint}), {endpoint})" for endpoint in _ENDS
    )
    label_expr = f"if({node_key} < min({neighbour_key}), node, min_by(neighbour, {neighbour_key}))"
    return links.groupBy("node").agg(*named(component=label_expr))


def connected_components(
    edges: DataFrame, merge: Callable[[DataFrame, int], DataFrame] = smallest_neighbours
) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by one of its members.

    In each iteration, ``merge`` assigns every node to a reachable node, and the resulting groups
    are contracted into the next iteration's nodes. The graph shrinks geometrically, so even a long
    chain needs only a logarithmic number of iterations (Bögeholz, Brand and Todor, ICDE 2020).
    """
    links = symmetrize_edges(edges.select("a", "b"))
    mappings = []
    with IterationScope() as scope:
        while not mappings or not links.isEmpty():
            mappings.append(stage_with_size(merge(links, len(mappings))))
            links = scope.step(_contract_edges, links, *mappings[-1])

    components, size = mappings.pop()
    for groups, _ in reversed(mappings):
        parents = components.toDF("component", "merged_into")
        joined = join_lookup(groups, parents, ["component"], "left", lookup_size=size)
        components = joined.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
        size = None
    return components


def _contract_edges(links: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """Return the distinct links between different groups. Hub links are salted in both joins."""
    for endpoint, group_col in zip(_ENDS, "ab", strict=True):
        links = join_lookup(
            links, groups.toDF(endpoint, group_col), [endpoint], lookup_size=size
        )
    return stage(links.filter("a != b").select("a", "b").toDF(*_ENDS).distinct())


def page_rank(
    edges: DataFrame,
    tolerance: float = 5e-4,
    max_steps: int = 200,
    links_per_salt: int = LINKS_PER_SALT,
) -> DataFrame:
    """Return each ``node`` with its ``neighbours``, ``strength`` and weighted PageRank ``score``.

    ``edges`` has one row per edge, with ``a``, ``b`` and a positive ``weight``. Each score has a
    relative error of at most ``tolerance``. Links are partitioned once, with hubs salted, and
    cached to avoid further shuffles. A lost partition is recomputed from the staged edges.
    """
    links = symmetrize_edges(stage(edges.select("a", "b", "weight")))
    degree_aggs = named(
        neighbours="count(*)",
        strength="sum(weight)",
        salts=f"ceil(count(*) / {links_per_salt})",
    )
    nodes = stage(links.groupBy("node").agg(*degree_aggs))
    (link_count,) = nodes.selectExpr("sum(neighbours)").first()
    if not link_count:
        return with_columns(nodes.drop("salts"), score="0D")

    hubs = nodes.filter("salts > 1").selectExpr("node AS neighbour", "salts")
    links = join_lookup(links, hubs, ["neighbour"], "left")
    links = with_columns(links, salt="coalesce(pmod(xxhash64(node), salts), 0)").drop(
        "salts"
    )
    # Spark doesn't treat a single partition as hash-partitioned and would shuffle every iteration.
    num_partitions = max(
        2, task_count(edges.sparkSession, link_count // _LINKS_PER_ROW)
    )
    links = (
        links.repartition(num_partitions, *_SENDER)
        .sortWithinPartitions(*_SENDER)
        .persist()
    )
    try:
        # Populate the cache first so Spark recognizes its partitioning and skips the shuffle.
        links.count()
        with IterationScope() as scope:
            return stage(
                _solve_conjugate_gradient(nodes, links, scope, tolerance, max_steps)
            )
    finally:
        links.unpersist()


def _solve_conjugate_gradient(
    nodes: DataFrame,
    links: DataFrame,
    scope: IterationScope,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Solve for the PageRank scores using the conjugate gradient method.

    With D the strengths and W the weights, the scores are proportional to D y, where y solves
    (D - DAMPING W) y = 1. That matrix is symmetric and positive definite, so the method applies,
    and it needs far fewer passes over the links than power iteration. The inverse has no negative
    entries, so the largest residual bounds the relative error of every score.
    """
    node_count, mean_strength = nodes.selectExpr("count(*)", "avg(strength)").first()
    # Initialize scores proportional to strength: a close estimate with a known residual.
    state = with_columns(
        nodes,
        solution=f"{1 / ((1 - DAMPING) * mean_strength)!r}D",
        residual=f"1 - strength / {mean_strength!r}D",
        direction="0D",
    )
    previous_norm = float("inf")
    for _ in range(max_steps):
        norm, max_residual = state.selectExpr(
            "sum(residual * residual / strength)", "max(abs(residual))"
        ).first()
        if max_residual <= tolerance:
            score = f"strength * solution * {(1 - DAMPING) / node_count!r}D"
            return state.select("node", "neighbours", "strength", *named(score=score))

        beta, previous_norm = norm / previous_norm, norm
        state = with_columns(
            state, direction=f"residual / strength + {beta!r}D * direction"
        )
        state = scope.step(stage, _with_matvec_product(state, links))
        alpha = norm / state.selectExpr("sum(direction * image)").first()[0]
        state = with_columns(
            state,
            solution=f"solution + {alpha!r}D * direction",
            residual=f"residual - {alpha!r}D * image",
        ).drop("image")
    raise ConvergenceError(f"PageRank did not reach {tolerance} in {max_steps} steps.")


def _with_matvec_product(state: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``image``, the product of D - DAMPING W and the search direction."""
    senders = state.select(
        "direction", *named(neighbour="node", salt="explode(sequence(0, salts - 1))")
    )
    messages = links.join(senders.hint("merge"), _SENDER)
    inflows = messages.groupBy("node").agg(*named(inflow="sum(weight * direction)"))
    matvec = f"strength * direction - {DAMPING}D * coalesce(inflow, 0)"
    return with_columns(
        state.join(inflows.hint("merge"), "node", "left"), image=matvec
    ).drop("inflow")
