"""Models: customer clusters, order return risk and category demand forecasts.

All training runs on Spark: ``pyspark.ml`` for k-means and logistic regression,
DataFrame aggregations for the forecast. Only models and centroids (a handful of
numbers) reach the driver.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numeric import discounted
from vitrine.functions.status import match_key
from vitrine.operators.joins import lookup_join, small_lookup
from vitrine.session import ensure_checkpoint_dir

# --------------------------------------------------------------------------
# Customer clusters
# --------------------------------------------------------------------------


def customer_features(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Standardised ln(1 + orders) and ln(1 + spend) of users with an order."""
    per_user = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("spend")
    )
    known = per_user.join(users.select("user_id"), "user_id", "left_semi")
    raw = known.select(
        "user_id",
        F.log1p(F.col("n").cast("double")).alias("o"),
        F.log1p(F.greatest(F.coalesce(F.col("spend").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("r"),
    )
    stats = raw.agg(F.avg("o"), F.stddev_pop("o"), F.avg("r"), F.stddev_pop("r")).first()
    mo, so, mr, sr = (float(v) if v is not None else 0.0 for v in stats)
    so, sr = so or 1.0, sr or 1.0
    return raw.select("user_id", ((F.col("o") - mo) / so).alias("f_orders"), ((F.col("r") - mr) / sr).alias("f_revenue"))


def _nearest(centers: list[tuple[float, float]]) -> Column:
    """Index of the nearest center (first one on ties)."""
    dist = [(F.col("f_orders") - a) ** 2 + (F.col("f_revenue") - b) ** 2 for a, b in centers]
    best = F.lit(0)
    best_d = dist[0]
    for i in range(1, len(dist)):
        better = dist[i] < best_d
        best = F.when(better, F.lit(i)).otherwise(best)
        best_d = F.when(better, dist[i]).otherwise(best_d)
    return best


def _means(points: DataFrame, centers: list[tuple[float, float]]) -> list[tuple[float, float]]:
    rows = points.groupBy(_nearest(centers).alias("c")).agg(F.avg("f_orders"), F.avg("f_revenue")).collect()
    found = {r[0]: (r[1], r[2]) for r in rows}
    empty = [i for i in range(len(centers)) if i not in found]
    if empty:  # a cluster without members starts again at a customer far from all centers
        away = F.least(*[(F.col("f_orders") - a) ** 2 + (F.col("f_revenue") - b) ** 2 for a, b in found.values()])
        places = points.select("f_orders", "f_revenue", away.alias("away")).where("away > 0").distinct()
        far = places.orderBy(F.desc("away"), "f_orders", "f_revenue").limit(len(empty)).collect()
        found |= {i: (r.f_orders, r.f_revenue) for i, r in zip(empty, far)}
    return [found.get(i, centers[i]) for i in range(len(centers))]


def kmeans_customer_clusters(orders: DataFrame, users: DataFrame, k: int = 5, seed: int = 7, max_rounds: int = 1000) -> DataFrame:
    """Five activity clusters of customers by order count and spend.

    Spark ML's k-means|| gives the start; Lloyd rounds then continue until no
    customer changes cluster, so every centroid is exactly its members' mean and
    every customer's centroid is its nearest. Clusters are numbered 0 .. k-1 by
    centroid revenue ascending.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    points = customer_features(orders, users).checkpoint(eager=True)
    vectors = VectorAssembler(inputCols=["f_orders", "f_revenue"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(vectors)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        updated = _means(points, centers)
        stable = points.where(_nearest(centers) != _nearest(updated)).isEmpty()
        assignment_centers = centers
        centers = updated
        if stable:
            break
    else:
        raise RuntimeError(f"clusters still change after {max_rounds} rounds")
    final = _means(points, assignment_centers)
    order = sorted(range(k), key=lambda i: (final[i][1], final[i][0]))
    rank = {old: new for new, old in enumerate(order)}
    labels = F.create_map(*[x for old, new in rank.items() for x in (F.lit(old), F.lit(new))])
    cx = F.create_map(*[x for i, c in enumerate(final) for x in (F.lit(i), F.lit(c[0]))])
    cy = F.create_map(*[x for i, c in enumerate(final) for x in (F.lit(i), F.lit(c[1]))])
    assigned = points.withColumn("__c", _nearest(assignment_centers))
    return assigned.select(
        "user_id",
        "f_orders",
        "f_revenue",
        labels[F.col("__c")].cast("int").alias("cluster"),
        cx[F.col("__c")].alias("centroid_orders"),
        cy[F.col("__c")].alias("centroid_revenue"),
    )


# --------------------------------------------------------------------------
# Return risk
# --------------------------------------------------------------------------

_CATEGORICAL = ("category_key", "tier", "gender", "premium")
_NUMERIC = ("quantity", "price", "discount", "final_price", "age")


def order_risk_features(orders: DataFrame, products: DataFrame, users: DataFrame, brand_tiers: DataFrame) -> DataFrame:
    """Attributes known when an order is placed: quantity, product, brand tier, user.

    Orders whose product is unknown are dropped. Status and amounts are not used.
    """
    prods = products.select(
        F.col("product_id").alias("__pid"),
        match_key(F.col("category")).alias("category_key"),
        match_key(F.col("brand")).alias("__brand_key"),
        F.col("price").cast("double").alias("price"),
        F.col("discount").cast("double").alias("discount"),
        discounted(F.col("price"), F.col("discount")).cast("double").alias("final_price"),
    )
    tiers = small_lookup(brand_tiers.select(match_key(F.col("brand")).alias("__bk"), F.col("tier")))
    prods = prods.join(tiers, F.col("__brand_key") == F.col("__bk"), "left").drop("__bk", "__brand_key")
    base = orders.select("order_id", "user_id", "product_id", "quantity", "timestamp", "order_status")
    with_product = lookup_join(base, prods, "product_id", "__pid", "inner", row_id=["order_id"])
    people = users.select(
        F.col("user_id").alias("__uid"),
        F.col("age").cast("double").alias("age"),
        F.lower(F.trim("gender")).alias("gender"),
        F.col("premium_member").cast("string").alias("premium"),
    )
    joined = lookup_join(with_product, people, "user_id", "__uid", "left", row_id=["order_id"])
    return joined.select(
        "order_id",
        "timestamp",
        "order_status",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in _CATEGORICAL],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in _NUMERIC],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in ("age", "price", "discount")],
    )


def risk_pipeline() -> Pipeline:
    """Indexing, one-hot encoding and a regularised logistic regression."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in _CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in _CATEGORICAL], outputCols=[f"{c}_vec" for c in _CATEGORICAL], handleInvalid="keep"
    )
    inputs = [f"{c}_vec" for c in _CATEGORICAL] + list(_NUMERIC) + ["age_missing", "price_missing", "discount_missing"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def train_return_risk(features: DataFrame, before: date, model_path: str) -> PipelineModel:
    """Fit on completed or returned orders dated before ``before`` and save the model."""
    status = match_key(F.col("order_status"))
    train = features.where(
        F.col("timestamp").isNotNull() & (F.col("timestamp") < F.lit(before).cast("timestamp_ntz")) & status.isin("completed", "returned")
    ).withColumn("label", (status == "returned").cast("double"))
    model = risk_pipeline().fit(train)
    model.write().save(model_path)
    return model


def score_return_risk(features: DataFrame, model_path: str, year: int) -> DataFrame:
    """Return probability of every order dated in ``year``, from the saved model."""
    model = PipelineModel.load(model_path)
    scoped = features.where(F.year("timestamp") == year)
    scored = model.transform(scoped)
    return scored.select("order_id", vector_to_array("probability")[1].alias("return_probability"))


# --------------------------------------------------------------------------
# Repurchase
# --------------------------------------------------------------------------

#: Within how many days a customer orders again.
REPURCHASE_DAYS = 180
_HABITS = ("orders", "recent_orders", "last_order", "first_order", "spend", "age", "age_missing", "premium")


def repurchase_features(orders: DataFrame, users: DataFrame, as_of: date) -> DataFrame:
    """Habits of every registered user with an order before ``as_of``, known on that day.

    Counts, amounts and days since an order are logarithms; undated orders are left out.
    """
    day = F.lit(as_of).cast("timestamp_ntz")
    age = F.timestamp_diff("DAY", F.col("timestamp"), day)
    habits = orders.where(F.col("timestamp") < day).groupBy("user_id").agg(
        F.log1p(F.count(F.lit(1))).alias("orders"),
        F.log1p(F.count_if(age < REPURCHASE_DAYS)).alias("recent_orders"),
        F.log1p(F.min(age)).alias("last_order"),
        F.log1p(F.max(age)).alias("first_order"),
        F.log1p(F.greatest(F.coalesce(F.sum("total_price"), F.lit(0)), F.lit(0)).cast("double")).alias("spend"),
    )
    people = users.select(
        "user_id",
        F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("age"),
        F.col("age").isNull().cast("double").alias("age_missing"),
        F.coalesce(F.col("premium_member").cast("double"), F.lit(0.0)).alias("premium"),
    )
    return people.join(habits, "user_id")


def train_repurchase(orders: DataFrame, users: DataFrame, as_of: date, model_path: str) -> PipelineModel:
    """Fit and save a model of who orders again, from orders before ``as_of`` only.

    It learns from the customers of ``REPURCHASE_DAYS`` earlier and what they did since.
    """
    then = as_of - timedelta(days=REPURCHASE_DAYS)
    start, end = (F.lit(day).cast("timestamp_ntz") for day in (then, as_of))
    again = orders.where((F.col("timestamp") >= start) & (F.col("timestamp") < end)).select("user_id").distinct()
    known = repurchase_features(orders, users, then)
    train = known.join(again.withColumn("label", F.lit(1.0)), "user_id", "left").fillna(0.0, ["label"])
    assembler = VectorAssembler(inputCols=list(_HABITS), outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=100, regParam=0.001)]).fit(train)
    model.write().save(model_path)
    return model


def score_repurchase(orders: DataFrame, users: DataFrame, as_of: date, model_path: str) -> DataFrame:
    """Each customer's probability to order within ``REPURCHASE_DAYS`` of ``as_of``, from the saved model."""
    scored = PipelineModel.load(model_path).transform(repurchase_features(orders, users, as_of))
    return scored.select("user_id", vector_to_array("probability")[1].alias("repurchase_probability"))


# --------------------------------------------------------------------------
# Demand forecast
# --------------------------------------------------------------------------


def monthly_category_units(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per (category, month) over dated orders of known products.

    Orders are reduced per (product, month) before the join to the catalogue.
    """
    per_product = orders.where(F.col("timestamp").isNotNull()).groupBy(
        "product_id", F.trunc(F.to_date("timestamp"), "month").alias("month")
    ).agg(F.sum("quantity").alias("units"))
    cats = products.select(F.col("product_id").alias("__pid"), F.initcap(F.trim("category")).alias("category"))
    joined = per_product.join(cats, F.col("product_id") == F.col("__pid"))
    return joined.groupBy("category", "month").agg(F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"))


def demand_forecast(orders: DataFrame, products: DataFrame, horizon: int = 3) -> DataFrame:
    """Units per category for each of the ``horizon`` months after the history.

    The average of two simple forecasts, which back-tests better than either on
    the shop's history: the same month one year earlier scaled by the growth of
    the last twelve months over the twelve before (1 without that history), and
    the mean of the last three months. Months without orders count as zero.
    """
    monthly = monthly_category_units(orders, products)
    last = monthly.agg(F.max("month")).scalar()
    back = F.months_between(last, F.col("month"))
    history = monthly.groupBy("category").agg(
        F.sum(F.when(back < 12, F.col("units"))).alias("last12"),
        F.sum(F.when((back >= 12) & (back < 24), F.col("units"))).alias("prev12"),
        F.coalesce(F.sum(F.when(back < 3, F.col("units"))), F.lit(0)).alias("last3"),
        F.count(F.lit(1)).alias("history_months"),
    )
    targets = history.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "forecast_month", F.add_months(last, F.col("step"))
    )
    a_year_before = monthly.select(
        "category", F.add_months("month", 12).alias("forecast_month"), F.col("units").alias("year_before")
    )
    before = a_year_before.toDF("__category", "__month", "year_before")
    same = F.col("category").eqNullSafe(F.col("__category")) & (F.col("forecast_month") == F.col("__month"))
    joined = targets.join(before, same, "left")
    growth = F.when(F.col("prev12") > 0, F.col("last12") / F.col("prev12")).otherwise(F.lit(1.0))
    seasonal = F.coalesce(F.col("year_before"), F.lit(0)) * growth
    recent = F.col("last3") / 3.0
    return joined.select(
        "category",
        "forecast_month",
        "step",
        F.round((seasonal + recent) / 2, 2).cast("double").alias("forecast_units"),
        F.col("history_months").cast("int").alias("history_months"),
    )
