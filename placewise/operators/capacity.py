"""Placing services where their traffic arises while no region is overfilled.

Every region has a price per unit of memory, and each service takes the regions
that are worth most to it after paying.  Prices rise in rounds until regions
are full but not overfilled: one pass tells at which price each service would
give a region up, and the price that leaves the region just full follows.  The
few placements still too many then move where that costs least.  Only figures
per region and a bounded number of moves ever reach the driver.
"""

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placewise.functions.draws import uniform

#: Moves considered at once when the last placements are settled.
MOVES = 100_000


def _fleet(services: DataFrame, profile: DataFrame, regions: list, critical_size: int, other_size: int) -> DataFrame:
    """Per service: memory, number of regions, and its requests in every region, as an array in the order of ``regions``."""
    known = profile.where(F.col("avg_requests").isNotNull()).groupBy("service_id").agg(
        F.map_from_entries(F.collect_list(F.struct("region", "avg_requests"))).alias("known"))
    size = F.when(F.coalesce("latency_critical", F.lit(False)), critical_size).otherwise(other_size)
    names = F.array(*map(F.lit, regions))
    return services.join(known, "service_id", "left").select(
        "service_id", F.greatest(F.coalesce("memory_mb", F.lit(0)), F.lit(0)).cast("double").alias("memory"),
        F.least(size, F.lit(len(regions))).alias("size"),
        F.transform(names, lambda r: F.coalesce(F.try_element_at("known", r), F.lit(0.0))).alias("worth"))


def _bids(prices: list, unit: float, seed: int):
    """What each region is worth to a service after paying; a small draw parts services that are indifferent."""
    price = F.array(*[F.lit(float(p)) for p in prices])
    draws = F.transform("worth", lambda _, i: uniform(seed, "capacity_placement", "service_id", i))
    return F.zip_with(F.zip_with("worth", price, lambda w, p: w - p * F.col("memory")), draws, lambda b, u: b + unit * F.col("memory") * u)


def _ranked(bids):
    """Region numbers from the highest bid to the lowest, with the bids."""
    return F.array_sort(F.transform(bids, lambda b, i: F.struct((-b).alias("cost"), i.alias("region"))))


def _demand(fleet: DataFrame, prices: list, unit: float, seed: int) -> dict:
    """Per region: steps of (price increase at which services leave, their memory), from the keenest service down.

    A negative increase is the discount at which a service would come.  Services
    with almost the same limit share a step, so there are some hundred steps a region.
    """
    ranked = fleet.where("memory > 0").withColumn("ranked", _ranked(_bids(prices, unit, seed)))
    # A region taken competes with the best one left out, another with the last one taken.
    rival = F.element_at("ranked", F.when(F.col("place") < F.col("size"), F.col("size") + 1).otherwise(F.col("size")))
    limits = ranked.where(F.col("size") < len(prices)).select("*", F.posexplode("ranked").alias("place", "own")).select(
        F.col("own.region").alias("region"), "memory", ((rival["cost"] - F.col("own.cost")) / F.col("memory")).alias("limit"))
    step = F.round(F.asinh(F.col("limit") / unit) * 16)
    rows = limits.groupBy("region", step.alias("step")).agg(F.sum("memory").alias("memory"), F.min("limit").alias("low"), F.max("limit").alias("high")).collect()
    demand = {}
    for r in sorted(rows, key=lambda r: -r.step):
        demand.setdefault(r.region, []).append((r.high, r.low, r.memory))
    return demand


def _balancing_increase(steps: list, room: float) -> float:
    """The price increase at which the services that stay fill ``room``."""
    for high, low, memory in steps:
        if memory > room:
            return high - (high - low) * room / memory
        room -= memory
    return float("-inf")


def _cheapest_moves(fleet: DataFrame, loads: list, room: float) -> list:
    """Moves (service, from, to) that relieve overfilled regions at the least loss of requests, within all room."""
    free = [room - load for load in loads]
    over, under = ([r for r, f in enumerate(free) if side * f > 0] for side in (-1, 1))
    rooms = F.array(*[F.lit(float(f)) for f in free])
    options = (
        fleet.where("memory > 0").select("*", F.explode("chosen").alias("old")).where(F.col("old").isin(over))
        .select("*", F.explode(F.array_except(F.array(*map(F.lit, under)), "chosen")).alias("new"))
        .where(F.col("memory") <= F.element_at(rooms, F.col("new") + 1))
        .select("service_id", "memory", "old", "new", ((F.element_at("worth", F.col("old") + 1) - F.element_at("worth", F.col("new") + 1)) / F.col("memory")).alias("loss")))
    first = Window.partitionBy("old", "new").orderBy("loss", "service_id")
    best = options.withColumn("place", F.row_number().over(first)).where(F.col("place") <= max(1, MOVES // (len(over) * len(under))))
    queue = [(r.loss, r.service_id, r.old, r.new, r.memory) for r in best.collect()]
    heapq.heapify(queue)
    moves, moved = [], set()
    while queue:
        _, service, old, new, memory = heapq.heappop(queue)
        if free[old] < 0 and memory <= free[new] and service not in moved:
            moves.append((service, old, new))
            moved.add(service)
            free[old], free[new] = free[old] + memory, free[new] - memory
    return moves


def capacity_placement(services: DataFrame, profile: DataFrame, candidates: DataFrame, critical_size: int = 2, other_size: int = 3, rounds: int = 12,
                       seed: int = 42, strategy: str = "capacity") -> DataFrame:
    """Each service in the regions that send it most requests, as far as their memory allows.

    Critical services get ``critical_size`` regions and others ``other_size``
    (all if there are fewer), each taking the service's memory.  A region has
    room for an equal share of all memory and the largest service once more.
    """
    regions = [r.region for r in candidates.select("region").distinct().orderBy("region").collect()]  # the region catalogue
    if not regions:
        return services.select("service_id", F.lit(None).cast("string").alias("region"), F.lit(strategy).alias("strategy")).limit(0)
    fleet = _fleet(services, profile, regions, critical_size, other_size).checkpoint()
    wanted = F.aggregate(F.slice(F.sort_array("worth", asc=False), 1, F.col("size")), F.lit(0.0), lambda a, b: a + b)
    memory, largest, requests = fleet.agg(F.sum(F.col("memory") * F.col("size")), F.max("memory"), F.sum(wanted)).first()
    memory, largest = memory or 0.0, largest or 0.0
    room = memory / len(regions) + largest
    unit = 0.01 * requests / memory if memory and requests else 1.0

    prices, everywhere = [0.0] * len(regions), fleet.where(F.col("size") == len(regions)).agg(F.coalesce(F.sum("memory"), F.lit(0.0))).first()[0]
    for _ in range(rounds):
        demand = _demand(fleet, prices, unit, seed)
        loads = [everywhere + sum(m for high, low, m in demand.get(r, []) if low > 0) for r in range(len(regions))]
        if sum(max(0.0, load - room) for load in loads) <= 0.001 * memory:
            break
        # All prices move at once, so each goes only part of the way.
        prices = [p + 0.6 * (max(0.0, p + _balancing_increase(demand.get(r, []), room - everywhere)) - p) for r, p in enumerate(prices)]

    taken = F.transform(F.slice(_ranked(_bids(prices, unit, seed)), 1, F.col("size")), lambda c: c["region"])
    fleet = fleet.withColumn("chosen", taken).checkpoint()
    while True:
        found = dict(fleet.select(F.explode("chosen").alias("region"), "memory").groupBy("region").agg(F.sum("memory")).collect())
        loads = [found.get(r, 0.0) for r in range(len(regions))]
        if max(loads) <= room:
            break
        # While a region is overfilled, the emptiest one has room for any service, so every round gets further.
        moves = fleet.sparkSession.createDataFrame(_cheapest_moves(fleet, loads, room), "service_id long, old int, new int")
        swapped = F.transform("chosen", lambda r: F.when(r == F.col("old"), F.col("new")).otherwise(r))
        fleet = fleet.join(F.broadcast(moves), "service_id", "left").withColumn(
            "chosen", F.when(F.col("old").isNull(), F.col("chosen")).otherwise(swapped)).drop("old", "new").checkpoint()
    names = F.array(*map(F.lit, regions))
    return fleet.select("service_id", F.explode("chosen").alias("_r")).select(
        "service_id", F.element_at(names, F.col("_r") + 1).alias("region"), F.lit(strategy).alias("strategy"))
