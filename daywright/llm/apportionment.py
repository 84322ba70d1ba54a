"""Capped proportional allocation across sources, as fractional shares or integer seats."""

import numpy as np


def allocate_capped_shares(
    amount: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``amount`` by weight, redistributing any excess over a cap to the other sources."""
    shares = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        remaining = amount - shares[~uncapped].sum()
        shares[uncapped] = remaining * weights[uncapped] / weights[uncapped].sum()
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        uncapped &= ~exceeds_cap
    return shares


def sainte_lague(votes: np.ndarray, seats: int, caps: np.ndarray) -> np.ndarray:
    """Allocate ``seats`` to the highest quotients ``votes / (2 * seats held + 1)``, up to ``caps``.

    Ties are broken by source order. Instead of assigning one seat at a time, this binary searches
    for the cutoff quotient, so the runtime does not depend on ``seats``.
    Increasing ``seats`` never reduces a source's allocation.
    """
    caps = np.where(votes > 0, caps, 0)
    if seats >= caps.sum():
        return caps

    def allocate(seats_per_vote: float) -> np.ndarray:
        return np.minimum(np.floor(votes * seats_per_vote + 0.5), caps).astype(np.int64)

    low, high = 0.0, 1 / votes.max()
    while allocate(high).sum() <= seats:
        low, high = high, 2 * high
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if allocate(middle).sum() <= seats else (low, middle)
    assigned = allocate(low)
    tied = allocate(high) - allocate(low)
    return assigned + np.diff(
        np.minimum(np.cumsum(tied), seats - assigned.sum()), prepend=0
    )
