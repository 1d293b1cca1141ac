"""Bounded iteration for convergence loops, with a warning on non-convergence."""

import logging
from collections.abc import Iterator

log = logging.getLogger(__name__)


def iterate_with_limit(description: str, max_iterations: int) -> Iterator[int]:
    """Yield iteration numbers for a loop that breaks on convergence. Log a warning if the limit is exhausted."""
    yield from range(max_iterations)
    log.warning(
        "%s had not converged after %d steps; the last estimate is used",
        description,
        max_iterations,
    )
