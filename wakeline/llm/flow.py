"""Minimum-cost flow for allocating words from source pools to their eligible quotas."""

from collections import Counter, deque
from collections.abc import Hashable, Mapping, Sequence

STEPS_PER_PASS = 16
"""The number of times a pool's marginal cost per word increases during one pass over the pool."""


def min_cost_flow(
    pool_sizes: Sequence[int],
    eligible_quotas: Sequence[Sequence[Hashable]],
    quotas: Mapping[Hashable, int],
    max_passes: int,
) -> list[Counter]:
    """Return the word count each pool allocates to each of its `eligible_quotas`, filling `quotas` as far as possible.

    The cost of a word is the step at which it is drawn from its pool. The cost is therefore convex: unused words are
    exhausted before any are repeated, and repeats are spread evenly. Since rerouting flow is free, the successive
    shortest path algorithm reduces to raising capacities step by step and pushing the maximum flow at each step.
    """
    network = _FlowNetwork(eligible_quotas, quotas)
    active_pools = range(len(pool_sizes))
    for step in range(1, max_passes * STEPS_PER_PASS + 1):
        active_pools = [
            pool
            for pool in active_pools
            if network.raise_to(pool, pool_sizes[pool] * step // STEPS_PER_PASS)
        ]
    return [+flow for flow in network.flows]


class _FlowNetwork:
    def __init__(
        self,
        eligible_quotas: Sequence[Sequence[Hashable]],
        quotas: Mapping[Hashable, int],
    ):
        self.outlets = eligible_quotas
        self.wanted = dict(quotas)
        self.flows = [Counter() for _ in eligible_quotas]
        self.inlets = {quota: [] for quota in quotas}
        for pool, reachable in enumerate(eligible_quotas):
            for quota in reachable:
                self.inlets[quota].append(pool)
        self.dead_ends = set()

    def raise_to(self, pool: int, target: int) -> bool:
        """Augment a pool's outflow to `target`. Return False on failure, after which its outflow can never increase."""
        while (remaining := target - self.flows[pool].total()) > 0:
            path = self._path(pool)
            if path is None:
                return False
            reroutes = list(zip(path[0::2], path[1::2], path[2::2]))
            bottleneck = min(
                remaining,
                self.wanted[path[-1]],
                *(self.flows[via_pool][src] for src, via_pool, _ in reroutes),
            )
            self.flows[pool][path[0]] += bottleneck
            for src, via_pool, dst in reroutes:
                self.flows[via_pool].update({src: -bottleneck, dst: bottleneck})
            self.wanted[path[-1]] -= bottleneck
        return True

    def _path(self, pool: int) -> list | None:
        """Find a shortest augmenting path to an unfilled quota by breadth-first search, or return None.

        The path alternates quota, pool, quota, ..., with each pool rerouting flow to the next quota.
        """
        paths = {
            quota: [quota]
            for quota in self.outlets[pool]
            if quota not in self.dead_ends
        }
        queue = deque(sorted(paths, key=lambda quota: not self.wanted[quota]))
        while queue:
            quota = queue.popleft()
            if self.wanted[quota]:
                return paths[quota]
            for via_pool in self.inlets[quota]:
                for next_quota in (
                    self.outlets[via_pool] if self.flows[via_pool][quota] else ()
                ):
                    if next_quota not in paths and next_quota not in self.dead_ends:
                        paths[next_quota] = [*paths[quota], via_pool, next_quota]
                        queue.append(next_quota)
        self.dead_ends.update(paths)
        return None
