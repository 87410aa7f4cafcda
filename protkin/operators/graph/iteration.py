"""Fixed-point iteration and frontier expansion for the iterative graph operators.

Both loops run a *pass* of one or more steps in a single Spark plan, then checkpoint the result to
shared storage. This bounds the plan size and the recomputation needed after executor loss.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from protkin import filesystem
from protkin.scratch import ScratchTable, read_scratch_tables, save

STEPS_PER_PASS = 5
# Up to these sizes a step is cheaper than a write, so several steps run between checkpoints.
SMALL_GRAPH_BYTES = 2 << 20
SMALL_FRONTIER_ROWS = 200_000

# Takes the previous step's output and the current step number (1-based).
Step = Callable[[DataFrame, int], DataFrame]


def choose_steps_per_pass(edges: DataFrame) -> int:
    """Choose the steps per pass for a traversal that may visit only a few of the ``edges``.

    Large graphs are checkpointed after every step. This lets Spark detect a small frontier and
    broadcast it instead of shuffling and sorting all the edges.
    """
    return STEPS_PER_PASS if filesystem.is_small_input(edges, SMALL_GRAPH_BYTES) else 1


def iterate_until_converged(
    state: DataFrame,
    step: Step,
    max_steps: int | None = None,
    steps_per_pass: int = STEPS_PER_PASS,
) -> ScratchTable:
    """Apply ``step`` until no row is marked as ``changed``, and return the final state.

    The result's ``changed`` total is positive if ``max_steps`` was reached before convergence.
    """
    steps_done, previous_checkpoint = 0, None
    while True:
        steps = _get_next_pass_steps(steps_done, steps_per_pass, max_steps)
        checkpoint = save(reduce(step, steps, state), changed=count_if("changed"))
        steps_done = steps[-1]
        if previous_checkpoint:
            previous_checkpoint.discard()
        if not checkpoint.totals["changed"] or steps_done == max_steps:
            return checkpoint
        state = checkpoint.frame
        previous_checkpoint = checkpoint


def expand_frontier(
    frontier: DataFrame,
    step: Step,
    max_steps: int | None = None,
    steps_per_pass: int = STEPS_PER_PASS,
    prune: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``step`` until the frontier is empty, and return all levels with their ``depth``.

    ``prune`` takes the current pass's rows and those kept from earlier passes (``None`` on the
    first pass), and returns only the new rows.
    """
    steps_done, frontier_size, checkpoints = 0, 0, []
    while True:
        levels = []
        length = steps_per_pass if frontier_size <= SMALL_FRONTIER_ROWS else 1
        for depth in _get_next_pass_steps(steps_done, length, max_steps):
            frontier = step(frontier, depth)
            levels.append(frontier.selectExpr("*", f"{depth} AS depth"))
        pass_rows = reduce(DataFrame.union, levels)
        steps_done = steps_done + len(levels)
        if prune:
            pass_rows = prune(
                pass_rows, read_scratch_tables(checkpoints) if checkpoints else None
            )
        if steps_done == max_steps:
            return (
                pass_rows.unionByName(read_scratch_tables(checkpoints))
                if checkpoints
                else pass_rows
            )
        checkpoints.append(
            save(pass_rows, open=expr(f"count_if(depth = {steps_done})"))
        )
        if not (frontier_size := checkpoints[-1].totals["open"]):
            return read_scratch_tables(checkpoints)
        frontier = checkpoints[-1].frame.filter(f"depth = {steps_done}").drop("depth")


def _get_next_pass_steps(steps_done: int, length: int, max_steps: int | None) -> range:
    if max_steps is not None and max_steps < 1:
        raise ValueError("the number of steps must be at least 1")
    return range(
        steps_done + 1, min(steps_done + length, max_steps or steps_done + length) + 1
    )


def build_message_arcs(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Convert ``src``/``dst`` edges to ``sender``/``receiver`` arcs, keeping the other columns.

    Adds a self-loop for each endpoint so that a node receives its own state as a message. A step
    then needs to read the state only once.
    """
    stack_args = "src, dst, src, src, dst, dst" + (", dst, src" if both_ways else "")
    stack_expr = f"stack({4 if both_ways else 3}, {stack_args}) AS (sender, receiver)"
    return edges.selectExpr(stack_expr, *edges.drop("src", "dst").columns)
