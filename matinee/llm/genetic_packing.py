"""Bin packing with an island-model grouping genetic algorithm.

Pieces of equal length are interchangeable, so an individual stores each bin type once, with a count. It represents
a packing of the whole corpus, but its size scales with the bin capacity rather than the corpus size.
Each island is a Spark group. Between epochs, a shuffle migrates a copy of its best individual to the next island.
"""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matinee.operators.skew import repartition_evenly

Bin = tuple[int, ...]
Packing = Counter[Bin]

POPULATION_SCHEMA = "island bigint, n_bins bigint, slack double, bins array<array<bigint>>, copies array<bigint>"
WELL_FILLED_THRESHOLD = 0.99
CROSSOVER_FRACTION = 0.2
MUTATED_BIN_TYPES = 4


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings: island count, population per island, epoch count, and offspring per island per epoch."""

    islands: int = 8
    population: int = 8
    epochs: int = 3
    children: int = 40
    seed: int = 0


class Individual(NamedTuple):
    """A candidate packing. Sorts fittest first: fewest bins, then free space concentrated in the fewest bins."""

    n_bins: int
    slack: float
    bins: tuple[Bin, ...]
    copies: tuple[int, ...]

    @staticmethod
    def of(packing: Packing, capacity: int) -> "Individual":
        bins, copies = zip(*sorted(packing.items()))
        slack = (
            sum(
                count * (capacity**2 - sum(bin_type) ** 2)
                for bin_type, count in packing.items()
            )
            / capacity**2
        )
        return Individual(sum(copies), slack, bins, copies)

    def packing(self) -> Packing:
        return Counter(dict(zip(self.bins, self.copies)))


def evolve_packing(
    spark: SparkSession,
    length_counts: Mapping[int, int],
    capacity: int,
    config: EvolutionConfig = EvolutionConfig(),
) -> Packing:
    """Return the best packing found for the given piece counts by length; never worse than best-fit decreasing."""
    if not length_counts:
        return Counter()

    def run_epoch(islands: DataFrame, epoch: int) -> DataFrame:
        def process_island(rows: pa.Table) -> pa.Table:
            return _evolve_island(rows, epoch, length_counts, capacity, config)

        return (
            repartition_evenly(islands, "island")
            .groupBy("island")
            .applyInArrow(process_island, POPULATION_SCHEMA)
        )

    islands = spark.range(config.islands).toDF("island")
    for epoch in range(config.epochs):
        islands = run_epoch(islands, epoch)
    best = islands.orderBy(*Individual._fields).first()
    return Counter(dict(zip(map(tuple, best.bins), best.copies)))


def best_fit(
    packing: Packing, pieces: Iterable[tuple[int, int]], capacity: int
) -> Packing:
    """Place the ``(length, count)`` pieces in order into the fullest bin that fits, opening new bins as needed."""
    bins_by_space: dict[int, list[tuple[Bin, int]]] = defaultdict(list)
    for bin_type, count in packing.items():
        bins_by_space[capacity - sum(bin_type)].append((bin_type, count))
    # Bit r is set while some bin has exactly r free space.
    space_mask = sum(1 << space for space in bins_by_space)
    for length, remaining in pieces:
        while remaining:
            bin_type, space, count = (), capacity, remaining
            if fit_mask := space_mask >> length:
                space = length + (fit_mask & -fit_mask).bit_length() - 1
                bin_type, count = bins_by_space[space].pop()
            per_bin = min(space // length, remaining)
            bins_used = min(count, remaining // per_bin)
            if bin_type and bins_used < count:
                bins_by_space[space].append((bin_type, count - bins_used))
            if not bins_by_space[space]:
                space_mask &= ~(1 << space)
            bins_by_space[space - per_bin * length].append(
                (tuple(sorted(bin_type + (length,) * per_bin, reverse=True)), bins_used)
            )
            space_mask |= 1 << (space - per_bin * length)
            remaining -= bins_used * per_bin
    result: Packing = Counter()
    for bins in bins_by_space.values():
        for bin_type, count in bins:
            result[bin_type] += count
    return result


def crossover(
    receiver: Packing, donor: Packing, capacity: int, rng: random.Random
) -> Packing:
    """Inject well-filled donor bins, remove receiver bins with duplicated pieces, and repack the displaced pieces."""
    injection_rate = rng.random() ** 2 * CROSSOVER_FRACTION
    donor_only = (donor - receiver).items()
    well_filled = [
        (bin_type, count)
        for bin_type, count in donor_only
        if sum(bin_type) >= WELL_FILLED_THRESHOLD * capacity
    ]
    injected = Counter(
        {
            bin_type: count
            for bin_type, count in well_filled
            if rng.random() < injection_rate
        }
    )
    surplus = count_pieces_by_length(injected)
    retained = Counter(receiver)
    for bin_type in sorted(
        (bin_type for bin_type in receiver if not surplus.keys().isdisjoint(bin_type)),
        key=sum,
    ):
        contents = Counter(bin_type)
        n_removed = min(
            retained[bin_type],
            max(
                0,
                *(
                    -(-surplus[length] // per_bin)
                    for length, per_bin in contents.items()
                ),
            ),
        )
        retained[bin_type] -= n_removed
        surplus.subtract(
            {length: n_removed * per_bin for length, per_bin in contents.items()}
        )
    return best_fit(
        retained + injected, sorted((-surplus).items(), reverse=True), capacity
    )


def mutate(packing: Packing, capacity: int, rng: random.Random) -> Packing:
    """Remove bins of the least-filled type and a few random types, then repack their pieces in a perturbed order."""
    bin_types = list(packing)
    selected = [min(bin_types, key=sum), *rng.choices(bin_types, k=MUTATED_BIN_TYPES)]
    removed = Counter(
        {bin_type: rng.randint(1, packing[bin_type]) for bin_type in selected}
    )
    return best_fit(
        packing - removed,
        _sort_with_noise(count_pieces_by_length(removed), rng.random(), rng),
        capacity,
    )


def count_pieces_by_length(packing: Packing) -> Counter[int]:
    """Count the pieces of each length in a packing."""
    length_counts: Counter[int] = Counter()
    for bin_type, count in packing.items():
        for length in bin_type:
            length_counts[length] += count
    return length_counts


def _sort_with_noise(
    length_counts: Mapping[int, int], noise: float, rng: random.Random
) -> list[tuple[int, int]]:
    """Sort by descending length with random jitter. The order is exact when ``noise`` is 0."""
    return sorted(
        sorted(length_counts.items()),
        key=lambda item: -item[0] * (1 + noise * rng.uniform(-1, 1)),
    )


def _tight_packing(
    length_counts: Mapping[int, int], capacity: int, rng: random.Random
) -> Packing:
    """Fill bins exactly by combining the longest pieces with one or two others where possible; best-fit the rest."""
    remaining = Counter(length_counts)
    full_bins = Counter()
    candidate_lengths = sorted(length_counts)
    rng.shuffle(candidate_lengths)
    for length in sorted(length_counts, reverse=True):
        space = capacity - length
        for second in (space, *candidate_lengths):
            if not remaining[length]:
                break
            third = space - second
            if remaining.get(second) and (third == 0 or remaining.get(third)):
                bin_type = tuple(
                    sorted(filter(None, (length, second, third)), reverse=True)
                )
                count = min(
                    remaining[piece] // bin_type.count(piece) for piece in bin_type
                )
                full_bins[bin_type] += count
                remaining.subtract(
                    {piece: count * bin_type.count(piece) for piece in bin_type}
                )
    return best_fit(+full_bins, sorted(remaining.items(), reverse=True), capacity)


def _initial_population(
    length_counts: Mapping[int, int], capacity: int, size: int, rng: random.Random
) -> list[Individual]:
    """Seed the population with best-fit decreasing, then alternate tight and perturbed best-fit packings."""
    packings = (
        (
            _tight_packing(length_counts, capacity, rng)
            if index % 2
            else best_fit(
                Counter(), _sort_with_noise(length_counts, 0.02 * index, rng), capacity
            )
        )
        for index in range(size)
    )
    return [Individual.of(packing, capacity) for packing in packings]


def _evolve_island(
    rows: pa.Table,
    epoch: int,
    length_counts: Mapping[int, int],
    capacity: int,
    config: EvolutionConfig,
) -> pa.Table:
    """Evolve one island for one epoch. The result is deterministic, so a retried task produces the same rows."""
    island = rows["island"][0].as_py()
    rng = random.Random(f"{config.seed} {island} {epoch}")
    if epoch == 0:
        population = _initial_population(
            length_counts, capacity, config.population, rng
        )
    else:
        population = [
            Individual(
                row["n_bins"],
                row["slack"],
                tuple(map(tuple, row["bins"])),
                tuple(row["copies"]),
            )
            for row in rows.to_pylist()
        ]
    population = sorted(set(population))
    for _ in range(config.children):
        receiver = min(rng.choices(population, k=2))
        donor = rng.choice(population)
        packing = crossover(receiver.packing(), donor.packing(), capacity, rng)
        child = Individual.of(
            mutate(packing, capacity, rng) if rng.random() < 0.5 else packing, capacity
        )
        if child not in population:
            population = sorted([*population, child])[: config.population]
    target_islands = [island] * len(population) + [(island + 1) % config.islands]
    columns = dict(zip(Individual._fields, map(list, zip(*population, population[0]))))
    return pa.table({"island": target_islands, **columns})
