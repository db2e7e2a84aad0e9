"""How freight cost and delivery time grow with the distance an item travels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.functions.text import folded_key
from sparkelt.operators.latest import pick_per_key
from sparkelt.operators.skew import skew_join
from sparkelt.plans.marketplace import stg_order_items
from sparkelt.plans.orders import RAW_CUSTOMER_COLUMNS, delivered_orders
from sparkelt.sources import landing

PLACES_FILE = "shop_geolocation_dataset.csv"
PLACE_COLUMNS = ("zip_code_prefix", "lat", "lng", "city", "state")
EARTH_RADIUS_KM = 6371
STEP_KM = 100


def _city(state: Column | str, city: Column | str) -> Column:
    """A city as its upper-case state and folded name; null if either is."""
    known = F.struct(F.upper(state).alias("state"), folded_key(city).alias("city"))
    return F.when(known["state"].isNotNull() & known["city"].isNotNull(), known)


def landed_places(landed: DataFrame) -> DataFrame:
    """The distinct places of all landed geolocation files, each file read in its
    own encoding."""
    files = landing.candidates(landed).where(F.col("FILE_NAME") == PLACES_FILE)
    content = landing.without_bom("CONTENT")
    text = F.when(landing.encoding_of("CONTENT") == "utf-8", F.decode(content, "UTF-8")).otherwise(landing.decode_latin1(content))
    texts = files.select("PATH", text.alias("TEXT")).repartition("PATH")
    records = landing.bound_csv_records(texts, [f"geolocation_{c}" for c in PLACE_COLUMNS]).select("FIELDS").distinct()
    return records.select(*[F.get("FIELDS", F.lit(i)).alias(c) for i, c in enumerate(PLACE_COLUMNS)])


def city_centres(places: DataFrame) -> DataFrame:
    """Mean latitude and longitude of the places of each city."""
    located = places.select(_city("state", "city").alias("city"), F.col("lat").try_cast("double").alias("lat"), F.col("lng").try_cast("double").alias("lng"))
    located = located.where("city IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL")
    return located.groupBy("city").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def great_circle_km(lat: Column, lng: Column, to_lat: Column, to_lng: Column) -> Column:
    """Distance on a sphere between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat, to_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * half(lng, to_lng)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def freight_by_distance(
    raw_orders: DataFrame, raw_customers: DataFrame, raw_order_items: DataFrame, raw_sellers: DataFrame, places: DataFrame
) -> DataFrame:
    """Delivered items, mean freight and mean lead days per 100 km between the
    centres of the seller's and the buyer's city. Items for which either centre is
    unknown have a null distance.

    Items are added up per buyer's city and seller, then per pair of cities, before
    they meet the sellers and the centres, so a busy city costs a row per task.
    """
    accounts = pick_per_key(raw_customers.select(*RAW_CUSTOMER_COLUMNS), ["customer_id"], [])
    accounts = accounts.select("customer_id", _city("customer_state", "customer_city").alias("buyer"))
    delivered = skew_join(delivered_orders(raw_orders).select("order_id", "customer_id", "lead_days"), accounts, ["customer_id"])
    items = skew_join(stg_order_items(raw_order_items), delivered, ["order_id"])
    sums = ("items", "freight", "freights", "days")
    sold = items.groupBy("buyer", "seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("freight_value").alias("freight"),
        F.count("freight_value").alias("freights"),
        F.sum("lead_days").alias("days"),
    )
    sellers = pick_per_key(raw_sellers.select("seller_id", "seller_state", "seller_city"), ["seller_id"], [])
    sellers = sellers.select("seller_id", _city("seller_state", "seller_city").alias("seller"))
    pairs = sold.join(sellers, "seller_id", "left").groupBy("buyer", "seller").agg(*[F.sum(c).alias(c) for c in sums])
    centres = city_centres(places)
    for side in ("buyer", "seller"):
        pairs = pairs.join(centres.select(F.col("city").alias(side), F.struct("lat", "lng").alias(f"{side}_at")), side, "left")
    km = great_circle_km(F.col("buyer_at.lat"), F.col("buyer_at.lng"), F.col("seller_at.lat"), F.col("seller_at.lng"))
    # ``least`` skips nulls, so an unknown centre has to be ruled out here.
    known = F.col("buyer_at").isNotNull() & F.col("seller_at").isNotNull()
    distance = F.when(known, (F.floor(km / STEP_KM) * STEP_KM).cast("int")).alias("distance_km")
    return pairs.groupBy(distance).agg(
        F.sum("items").alias("items"),
        F.try_divide(F.sum("freight"), F.sum("freights")).alias("avg_freight"),
        (F.sum("days") / F.sum("items")).alias("avg_lead_days"),
    )
