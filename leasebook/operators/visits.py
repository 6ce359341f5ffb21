"""A field visit plan: which agent calls on which contract in arrears."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebook.config import Calendar
from leasebook.functions import money
from leasebook.functions.grouping import top_k_per_group
from leasebook.operators.schedule import arrears_states
from leasebook.sources.storage import fresh_dir

K = "contract_number"
AGENT = "current_agent_id"
c = F.col


def _teams(contracts: DataFrame) -> DataFrame:
    """Each agent with its team: the agents that serve the same districts.  An
    agent without a district is a team of its own."""
    served = (contracts.where(c(AGENT).isNotNull()).select(AGENT, "agent_district").distinct()
              .groupBy(AGENT).agg(F.sort_array(F.collect_set("agent_district")).alias("districts"))
              .withColumn("alone", F.when(F.size("districts") == 0, c(AGENT)).otherwise("")))
    teams = served.groupBy("districts", "alone").agg(F.min(AGENT).alias("team"), F.count(F.lit(1)).alias("size"))
    return served.join(teams, ["districts", "alone"]).select(AGENT, "team", "size", "districts")


def _areas(contracts: DataFrame, agents: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Which areas a contract lies in and which teams serve an area.

    An area is a district or a single agent's own round, so contracts reach all
    agents of their district without a row per pair.  An own round is left out
    where the agent serves the contract's district anyway.  It takes seats of
    the agent's team, but no more than ``limit``.  An area's teams are numbered."""
    linked = contracts.where(c(AGENT).isNotNull()).select(K, AGENT).distinct()
    located = contracts.where("customer_district is not null").select(K, c("customer_district").alias("district")).distinct()
    serving = agents.select(AGENT, "team", "size", F.explode("districts").alias("district"))
    covered = linked.join(located, K).join(serving, [AGENT, "district"], "left_semi")
    district, own = F.concat(F.lit("district "), "district").alias("area"), F.concat(F.lit("agent "), AGENT).alias("area")
    lies_in = located.select(K, district).union(linked.join(covered, [K, AGENT], "left_anti").select(K, own))
    seats = (c("size") * limit).alias("seats")
    serves = (serving.select(district, "team", F.lit(None).cast("string").alias("own"), seats, c("size").alias("agents")).distinct()
              .union(agents.select(own, "team", AGENT, seats, F.lit(1))))
    numbered = serves.withColumn("number", F.row_number().over(Window.partitionBy("area").orderBy("team")) - 1)
    return lies_in, numbered.join(serves.groupBy("area").agg(F.count(F.lit(1)).alias("teams")), "area")


def _ranked(values: DataFrame, lies_in: DataFrame, serves: DataFrame, limit: int) -> DataFrame:
    """Of the contracts with the same areas, as many as these areas' agents can
    visit and one more, the most valuable first.  The others are in no best plan."""
    reach = (lies_in.join(serves.groupBy("area").agg(F.sum("agents").alias("agents")), "area").groupBy(K)
             .agg(F.sort_array(F.collect_list("area")).alias("areas"), (F.sum("agents") * limit).alias("places")))
    return top_k_per_group(values.join(reach, K), ["areas"], [c("value").desc(), K], c("places") + 1)


def _first_prices(ranked: DataFrame, serves: DataFrame) -> DataFrame:
    """Prices that teams reach in any case: contracts that lie only in their
    districts fill all seats there and leave one over, whose value is the price."""
    left = ranked.where((c("rank") > c("places")) & F.forall("areas", lambda area: area.startswith("district ")))
    # A little less, so that contracts of just this value still bid.
    return (left.select("value", F.explode("areas").alias("area")).join(serves, "area")
            .groupBy("team").agg((F.max("value") * (1 - 1e-9)).alias("first_price")))


def _bids(waiting: DataFrame, lies_in: DataFrame, serves: DataFrame, held: DataFrame, limit: int, step: float, turn: int) -> DataFrame:
    """One bid of each waiting contract that is worth more than its cheapest seat's price."""
    full = held.groupBy("team").agg(F.when(F.count(F.lit(1)) >= F.max("seats"), F.min("bid")).alias("team_price"))
    busy = held.where("own is not null").groupBy("own").agg(F.when(F.count(F.lit(1)) >= limit, F.min("bid")).alias("own_price"))
    seats = (serves.join(full, "team", "left").join(busy, "own", "left")
             .withColumn("price", F.greatest("first_price", "team_price", "own_price")))
    cheapest = (top_k_per_group(seats, ["area"], ["price", F.xxhash64("team", F.lit(turn)), "team"], 2, salt_col="team")
                .groupBy("area").agg(F.first("teams").alias("teams"), F.collect_list(F.struct("price", "team", "own", "seats")).alias("offers")))
    drawn = F.xxhash64(K, "area", F.lit(turn))
    # Contracts choose differently among equal prices.
    offers = F.transform("offers", lambda o: F.struct(o.price.alias("price"), F.xxhash64(K, o.team, o.own, F.lit(turn)).alias("drawn"),
                                                      o.team.alias("team"), o.own.alias("own"), o.seats.alias("seats")))
    bidders = (waiting.join(lies_in, K).join(cheapest, "area").withColumn("offers", offers).groupBy(K, "value")
               .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("offers")))).alias("offers"),
                    F.min_by(F.struct("area", F.pmod(drawn, c("teams")).cast("int").alias("number")), drawn).alias("other"))
               .withColumns({"best": c("offers")[0], "next": F.get("offers", F.lit(1))}).where(c("value") > c("best.price")))
    other = seats.select(c("area").alias("_area"), c("number").alias("_number"), c("price").alias("_price"),
                         F.struct("team", "own", "seats").alias("_seat"))
    rise = c("value") * step
    best = F.struct("best.team", "best.own", "best.seats")
    spread_out = ((c("_seat.team") != c("best.team")) & (c("_price") <= c("best.price") + rise / 2) & (c("_price") < c("value")))
    return (bidders.join(other, (c("other.area") == c("_area")) & (c("other.number") == c("_number")))
            .select(K, F.when(spread_out, c("_seat")).otherwise(best).alias("seat"), "value",
                    F.least("value", F.when(spread_out, c("best.price")).otherwise(F.coalesce("next.price", "value")) + rise).alias("bid"))
            .select(K, "seat.*", "value", "bid"))


def _keep(bids: DataFrame, limit: int) -> DataFrame:
    """The highest bids that each team has seats for, no more than ``limit`` of them for one agent's own round."""
    own = top_k_per_group(bids.where("own is not null"), ["own"], [c("bid").desc(), K], limit).select(*bids.columns)
    return top_k_per_group(bids.where("own is null").union(own), ["team"], [c("bid").desc(), K], c("seats")).select(*bids.columns)


def _seated(held: DataFrame, agents: DataFrame, limit: int) -> DataFrame:
    """An agent for every held contract: its own round's, or one of the team with a seat left."""
    own = held.where("own is not null").select(K, c("own").alias(AGENT))
    free = (agents.join(own.groupBy(AGENT).agg(F.count(F.lit(1)).alias("taken")), AGENT, "left")
            .withColumn("left", limit - F.coalesce("taken", F.lit(0))).where(c("left") > 0)
            .select("team", AGENT, F.explode(F.sequence(F.lit(1), c("left").cast("int"))).alias("visit")))
    number = lambda *order: F.row_number().over(Window.partitionBy("team").orderBy(*order)).alias("number")
    return own.union(held.where("own is null").select(K, "team", number(K))
                     .join(free.select("team", AGENT, number("visit", AGENT)), ["team", "number"]).select(K, AGENT))


def assign_visits(values: DataFrame, contracts: DataFrame, limit: int, step: float = 0.04, spare: float = 0.01) -> DataFrame:
    """Agents for the contracts in ``values`` (contract_number and a positive value).

    An auction: agents that serve the same districts sell their visits together
    as a team.  Waiting contracts bid for their cheapest team, or one about as
    cheap, and each team keeps the highest bids that it has seats for.  A full
    team's price is the lowest bid it keeps.  A contract bids up to its second
    choice's price and ``step`` of its own value, or all of its value without a
    second choice, and gives up once every team costs more than it is worth.
    The auction ends when the contracts still bidding are worth no more than
    ``spare`` of those kept.  The kept ones are then worth at least
    1 / (1 + step + spare) of the best possible plan.  Every turn is written
    under the checkpoint folder, which cuts the lineage.
    """
    spark, root = values.sparkSession, fresh_dir(values.sparkSession, "visits")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    values, agents = stored(values.select(K, c("value").cast("double")), "values"), stored(_teams(contracts), "agents")
    lies_in, serves = _areas(contracts, agents, limit)
    lies_in, serves = stored(lies_in.join(values, K, "left_semi"), "lies-in"), stored(serves, "serves")
    ranked = stored(_ranked(values, lies_in, serves, limit), "ranked")
    values = ranked.where(c("rank") <= c("places")).select(K, "value")
    serves = stored(serves.join(_first_prices(ranked, serves), "team", "left").fillna(0.0, "first_price"), "priced")
    held = spark.createDataFrame([], f"{K} string, team string, own string, seats long, value double, bid double")
    worth = F.coalesce(F.sum("value"), F.lit(0.0))
    for turn in count():
        bids = stored(_bids(values.join(held, K, "left_anti"), lies_in, serves, held, limit, step, turn), f"bids-{turn:04d}")
        if bids.agg(worth).first()[0] <= spare * held.agg(worth).first()[0]:
            return _seated(held, agents, limit)
        held = stored(_keep(held.unionByName(bids), limit), f"turn-{turn:04d}")


def visit_plan(snapshots: DataFrame, contracts: DataFrame, cal: Calendar, limit: int = 10) -> DataFrame:
    """Visits to contracts in arrears at M: one agent each, at most ``limit`` per
    agent, covering at least 95% of the arrears that any such plan could cover.
    Agents visit contracts linked to them and contracts of districts they serve."""
    behind = (arrears_states(snapshots, contracts, cal).where("owed_period > 0 and monthly_payment > 0")
              .select(K, "owed_period", money(c("owed_period") * c("monthly_payment")).alias("arrears_value")))
    plan = assign_visits(behind.select(K, c("arrears_value").alias("value")), contracts, limit)
    return behind.join(plan, K).select(K, AGENT, c("owed_period").cast("int"), "arrears_value")
