"""Demand and place models: location clusters, weather effects, daily forecast.

The heavy part of each model is the Spark aggregation that builds its
training table (one row per place, per place and day, or per day); the
models themselves are Spark ML estimators fitted on those tables, so no row
of sales or weather is ever collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.geo import haversine_km
from storecast.functions.time import calendar_day, iso_weekday
from storecast.operators.joins import latest_per_day
from storecast.sources import tables

DEFAULT_CLUSTERS = 8
DEFAULT_HORIZON = 28
SEED = 42


# --------------------------------------------------------------------------
# Location clusters


def _unit_xyz(lat, lon):
    la = F.radians(lat.cast("double"))
    lo = F.radians(lon.cast("double"))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def location_clusters(customers: DataFrame, k: int = DEFAULT_CLUSTERS,
                      seed: int = SEED) -> DataFrame:
    """Customer places grouped into ``k`` regions by k-means on the unit sphere.

    Places are distinct ``(lat, lon)``, weighted by their customer rows, and
    clustered as 3-D unit vectors so regions never split at the date line.
    Returns ``lat, lon, customers, cluster, center_lat, center_lon,
    distance_km`` with one row per place.
    """
    places = (customers.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .groupBy("lat", "lon").agg(F.count(F.lit(1)).cast("long").alias("customers")))
    x, y, z = _unit_xyz(F.col("lat"), F.col("lon"))
    points = places.withColumns({"_x": x, "_y": y, "_z": z,
                                 "_w": F.col("customers").cast("double")})
    n = points.count()
    if n == 0:
        return points.select("lat", "lon", "customers",
                             F.lit(None).cast("int").alias("cluster"),
                             F.lit(None).cast("double").alias("center_lat"),
                             F.lit(None).cast("double").alias("center_lon"),
                             F.lit(None).cast("double").alias("distance_km"))
    features = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="_f").transform(points)
    # Cosine distance on unit vectors orders places by great-circle angle,
    # so each place joins the region whose centre direction is nearest.
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="_f", weightCol="_w",
                   predictionCol="cluster", maxIter=50, distanceMeasure="cosine").fit(features)
    centers = [(i, *map(float, c)) for i, c in enumerate(model.clusterCenters())]
    spark = customers.sparkSession
    center_df = spark.createDataFrame(centers, "cluster int, cx double, cy double, cz double")
    norm = F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2 + F.col("cz") ** 2)
    center_df = center_df.select(
        "cluster",
        F.degrees(F.asin(F.col("cz") / norm)).alias("center_lat"),
        F.degrees(F.atan2("cy", "cx")).alias("center_lon"))
    assigned = model.transform(features).select("lat", "lon", "customers",
                                                F.col("cluster").cast("int"))
    out = assigned.join(F.broadcast(center_df), "cluster")
    return out.select("lat", "lon", "customers", "cluster", "center_lat", "center_lon",
                      haversine_km(F.col("lat"), F.col("lon"), F.col("center_lat"),
                                   F.col("center_lon")).alias("distance_km"))


# --------------------------------------------------------------------------
# Weather effect on demand


def place_day_demand(sales: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per observed place and local day with its weather and its orders.

    ``orders`` counts distinct orders of customers at the place dated that
    day (0 if none); ``customers`` is the place's customer rows.  Weather is
    the day's mean temperature, humidity and wind, and its last condition.
    """
    w = weather.withColumn("day", calendar_day("date"))
    daily = (w.groupBy("lat", "lon", "day")
             .agg(F.avg(F.col("temp").cast("double")).alias("temp"),
                  F.avg(F.col("humidity").cast("double")).alias("humidity"),
                  F.avg(F.col("wind_speed").cast("double")).alias("wind_speed")))
    last = latest_per_day(weather, ["weather_type", "temp"]).select(
        "lat", "lon", "day", F.coalesce("weather_type", F.lit("unknown")).alias("weather_type"))
    people = (customers.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .groupBy("lat", "lon").agg(F.count(F.lit(1)).cast("long").alias("customers")))
    ids = customers.select("id", "lat", "lon").distinct()
    orders = (sales.where(F.col("order_date").isNotNull())
              .select("customer_id", "order_id", calendar_day("order_date").alias("day"))
              .distinct())
    placed = (orders.join(ids, orders["customer_id"] == ids["id"])
              .groupBy("lat", "lon", "day")
              .agg(F.count_distinct("order_id").cast("long").alias("orders")))
    return (daily.join(last, ["lat", "lon", "day"])
            .join(people, ["lat", "lon"])
            .join(placed, ["lat", "lon", "day"], "left")
            .withColumn("orders", F.coalesce("orders", F.lit(0)).cast("double")))


def _demand_pipeline(several_types: bool) -> Pipeline:
    types = [OneHotEncoder(inputCols=["_type_idx"], outputCols=["_type_vec"], dropLast=True)]
    return Pipeline(stages=[
        StringIndexer(inputCol="weather_type", outputCol="_type_idx",
                      stringOrderType="alphabetAsc"),
        *(types if several_types else []),  # a single condition has no effect to tell apart
        VectorAssembler(inputCols=["_type_vec"] * several_types + ["temp_c", "humidity_p", "wind_speed_f"],
                        outputCol="_features"),
        GeneralizedLinearRegression(family="poisson", link="log", featuresCol="_features",
                                    labelCol="orders", offsetCol="_log_customers",
                                    predictionCol="predicted_orders", maxIter=50,
                                    regParam=1e-6),
    ])


def _demand_features(table: DataFrame) -> DataFrame:
    def known(column: str, otherwise: float):
        # An unmeasured value counts as the mean of the measured ones.
        return F.coalesce(F.col(column), table.select(F.avg(column)).scalar(), F.lit(otherwise))

    return table.where(F.col("customers") > 0).withColumns({
        # Centre temperature on 280 K and scale the others, so the fitted
        # coefficients read as effects per 10 K, per 10 % humidity and per m/s.
        "temp_c": (known("temp", 280.0) - 280.0) / 10.0,
        "humidity_p": known("humidity", 0.0) / 10.0,
        "wind_speed_f": known("wind_speed", 0.0),
        "_log_customers": F.log(F.col("customers").cast("double")),
    })


def fit_demand_model(table: DataFrame):
    """A Poisson model of daily orders per customer at a place, by weather."""
    several = table.select("weather_type").distinct().limit(2).count() > 1
    return _demand_pipeline(several).fit(_demand_features(table))


def weather_demand_model(sales: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """How daily orders at a place depend on its weather, as model terms.

    A Poisson regression of a place-day's distinct orders on the day's
    condition (one term per condition against the last, alphabetically),
    temperature, humidity and wind, with the place's customer count as
    exposure.  ``rate_ratio`` is ``exp(coefficient)``: the factor by which the
    term multiplies expected orders per customer.
    """
    table = place_day_demand(sales, customers, weather)
    model = fit_demand_model(table)
    indexer, glm = model.stages[0], model.stages[-1]
    labels = indexer.labels
    terms = [f"weather_type={t}" for t in labels[:-1]]
    terms += ["temp_per_10K", "humidity_per_10pct", "wind_speed_per_ms"]
    coef = [float(c) for c in glm.coefficients]
    try:
        errors = [float(e) for e in glm.summary.coefficientStandardErrors]
    except Exception:
        errors = [math.nan] * (len(coef) + 1)
    rows = [("intercept", float(glm.intercept), errors[-1] if errors else math.nan)]
    rows += [(t, c, e) for t, c, e in zip(terms, coef, errors)]
    spark = sales.sparkSession
    out = spark.createDataFrame(rows, "term string, coefficient double, std_error double")
    return out.withColumn("rate_ratio", F.exp("coefficient"))


# --------------------------------------------------------------------------
# Daily forecast


def daily_history(sales: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Distinct orders per calendar day, with the day's customer-weighted mean temperature.

    Days without orders between the first and the last count 0.
    """
    orders = (sales.where(F.col("order_date").isNotNull())
              .groupBy(calendar_day("order_date").alias("day"))
              .agg(F.count_distinct("order_id").cast("double").alias("orders")))
    days = orders.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    days = days.select(F.explode(F.sequence("a", "b")).alias("day"))
    orders = days.join(orders, "day", "left").withColumn("orders", F.coalesce("orders", F.lit(0.0)))
    people = (customers.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .groupBy("lat", "lon").agg(F.count(F.lit(1)).cast("double").alias("_n")))
    temps = (weather.where(F.col("temp").isNotNull())
             .groupBy("lat", "lon", calendar_day("date").alias("day"))
             .agg(F.avg(F.col("temp").cast("double")).alias("_t"))
             .join(people, ["lat", "lon"])
             .groupBy("day")
             .agg((F.sum(F.col("_t") * F.col("_n")) / F.sum("_n")).alias("temp")))
    return orders.join(temps, "day", "left")


def _calendar_features(df: DataFrame, start: dt.date) -> DataFrame:
    return df.withColumns({
        "weekday": iso_weekday(F.col("day")).cast("string"),
        "month": F.month("day").cast("string"),
        "trend": F.datediff(F.col("day"), F.lit(start)).cast("double") / 365.0,
    })


def _forecast_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["weekday", "month"], outputCols=["_wd", "_mo"],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["_wd", "_mo"], outputCols=["_wdv", "_mov"]),
        VectorAssembler(inputCols=["_wdv", "_mov", "trend", "temp_f"], outputCol="_features",
                        handleInvalid="keep"),
        GeneralizedLinearRegression(family="poisson", link="log", featuresCol="_features",
                                    labelCol="orders", predictionCol="forecast_orders",
                                    maxIter=50, regParam=1e-4),
    ])


def forecast_orders(history: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Forecast distinct orders for the ``horizon`` days after the history.

    A Poisson regression on weekday, month, a linear trend and the day's
    mean temperature.  Future temperatures are not observed, so a future day
    uses the mean temperature of the same calendar day in past years (its
    climatology), and the overall mean where none exists.
    """
    span = history.agg(F.min("day").alias("a"), F.max("day").alias("b"),
                       F.avg("temp").alias("t")).first()
    if span["a"] is None:
        return history.sparkSession.createDataFrame([], "day date, forecast_orders double")
    start, end, mean_temp = span["a"], span["b"], span["t"] or 280.0
    climate = (history.where(F.col("temp").isNotNull())
               .groupBy(F.month("day").alias("_m"), F.dayofmonth("day").alias("_d"))
               .agg(F.avg("temp").alias("_clim")))
    train = _calendar_features(history, start).withColumn(
        "temp_f", (F.coalesce(F.col("temp"), F.lit(mean_temp)) - 280.0) / 10.0)
    model = _forecast_pipeline().fit(train)
    spark = history.sparkSession
    future = spark.range(1, horizon + 1).select(
        F.date_add(F.lit(end), F.col("id").cast("int")).alias("day"))
    future = (future.join(climate, (F.month("day") == F.col("_m"))
                          & (F.dayofmonth("day") == F.col("_d")), "left")
              .withColumn("temp", F.coalesce(F.col("_clim"), F.lit(mean_temp))))
    feats = _calendar_features(future, start).withColumn("temp_f", (F.col("temp") - 280.0) / 10.0)
    return model.transform(feats).select("day", "forecast_orders")


def daily_orders_forecast(sales: DataFrame, customers: DataFrame, weather: DataFrame,
                          horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Forecast of daily distinct orders for the days after the last sale."""
    return forecast_orders(daily_history(sales, customers, weather), horizon)


def _t(spark, root):
    return (tables.sales_order(spark, root), tables.customer_details(spark, root),
            tables.weather_details(spark, root))


def run_location_clusters(spark: SparkSession, root: str) -> DataFrame:
    return location_clusters(tables.customer_details(spark, root))


def run_weather_demand_model(spark: SparkSession, root: str) -> DataFrame:
    return weather_demand_model(*_t(spark, root))


def run_daily_orders_forecast(spark: SparkSession, root: str) -> DataFrame:
    return daily_orders_forecast(*_t(spark, root))
