"""Order line facts, aggregates by cart, day and city, and a category/price tier/month cube."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_day, utc_month
from tillworks.functions.numbers import total
from tillworks.functions.text import normalize_city
from tillworks.operators.grouping import aggregate_by_key
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import store
from tillworks.operators.tables import union_all
from tillworks.plans.sales.revenue import priced_lines, units_and_revenue

LINE_COLUMNS = ("cart_id", "user_id", "date", "product_id", "quantity")
CUBE_DIMENSIONS = ("category", "price_tier", "month")


def order_line_facts(
    products: DataFrame, lines: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per line with product and user attributes. ``users`` must be unique by id."""
    attributes = ("title", "category", "price", "price_tier")
    catalog = products.withColumn("product_known", F.lit(True))
    user_locations = users.select(
        F.col("id").alias("user_id"), "city", "zipcode", F.lit(True).alias("user_known")
    )
    # Join products last to avoid shuffling their titles with the lines.
    lines_with_location = lookup(lines.select(*LINE_COLUMNS), user_locations, "user_id")
    return priced_lines(
        catalog, lines_with_location, *attributes, "product_known", keyed_like=lines
    ).select(
        *LINE_COLUMNS,
        *attributes,
        "city",
        "zipcode",
        *(
            F.col(flag).isNotNull().alias(flag)
            for flag in ("product_known", "user_known")
        ),
        "revenue_cents",
    )


def cart_totals(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the buyer, date, size and revenue of each cart with at least one line."""
    cart_lines = lines.select(*LINE_COLUMNS).dropna(subset="cart_id")
    carts = aggregate_by_key(
        priced_lines(products, cart_lines),
        "cart_id",
        distinct="product_id",
        keyed_like=cart_lines,
        user_id=(F.min, "user_id"),
        date=(F.min, "date"),
        n_lines=(total, F.lit(1)),
        units=(total, "quantity"),
        revenue_cents=(total, "revenue_cents"),
        unpriced_lines=(total, F.isnull("price_cents").cast("int")),
    )
    return carts.select(
        "cart_id",
        "user_id",
        "date",
        "n_lines",
        F.col("n_distinct").alias("n_products"),
        "units",
        "revenue_cents",
        "unpriced_lines",
    )


def daily_orders(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate carts, buyers, first-time buyers, units and revenue per UTC day with lines.

    Also adds rolling revenue over seven calendar days and cumulative revenue. These unpartitioned
    windows run over the aggregated result, which has at most one row per day.
    """
    dated_lines = lines.select(
        utc_day("date").alias("day"), "cart_id", "user_id", "product_id", "quantity"
    ).dropna(subset="day")
    cart_sales = store(
        priced_lines(products, dated_lines)
        .groupBy("day", "cart_id", "user_id")
        .agg(*units_and_revenue())
    )
    user_days = cart_sales.select("user_id", "day").dropna().distinct()
    is_new_user = F.col("day") == F.min("day").over(Window.partitionBy("user_id"))
    daily_totals = _union_and_sum(
        "day",
        _distinct_value_indicators(cart_sales, "day", "cart_id", "n_carts"),
        user_days.select(
            "day", F.lit(1).alias("n_users"), is_new_user.cast("int").alias("new_users")
        ),
        cart_sales.select("day", "units", "revenue_cents"),
    )
    date_window = Window.orderBy(F.unix_date("day"))
    return daily_totals.select(
        "*",
        F.sum("revenue_cents")
        .over(date_window.rangeBetween(-6, 0))
        .alias("revenue_7d_cents"),
        F.sum("revenue_cents").over(date_window).alias("revenue_to_date_cents"),
    )


def revenue_cube(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate lines, carts, units and revenue by category, price tier and month, with subtotals.

    ``level`` is the grouping id: bits 4, 2 and 1 mark the respective dimensions as rolled up, which
    distinguishes a subtotal from a real null.

    A distinct count over a cube would shuffle every line eight times. Instead each cart is counted
    in just one of its cells per subtotal, which makes cart counts additive like the other measures.
    """
    lines_with_month = lines.select(
        "cart_id", utc_month("date").alias("month"), "product_id", "quantity"
    )
    cart_cells = (
        priced_lines(products, lines_with_month, "category", "price_tier")
        .groupBy("cart_id", *CUBE_DIMENSIONS)
        .agg(F.count("*").alias("n_lines"), *units_and_revenue())
    )
    cart_flags = {
        f"carts_{level}": _is_first_cart_cell(level).cast("long") for level in range(8)
    }
    sums = [
        total(name).alias(name)
        for name in ("n_lines", "units", "revenue_cents", *cart_flags)
    ]
    return (
        cart_cells.withColumns(cart_flags)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*sums)
        .cube(*CUBE_DIMENSIONS)
        .agg(F.grouping_id().cast("int").alias("level"), *sums)
        .withColumn("n_carts", F.array(*cart_flags)[F.col("level")])
        .select(
            "level", *CUBE_DIMENSIONS, "n_lines", "n_carts", "units", "revenue_cents"
        )
    )


def _is_first_cart_cell(level: int) -> Column:
    """Return whether a cell is its cart's first within its group at this grouping level.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sorts cover
    all levels. A cart's window partition has no more rows than the cube has cells.
    """
    grouping_cols = [
        name
        for name, bit in zip(CUBE_DIMENSIONS, (4, 2, 1), strict=True)
        if not level & bit
    ]
    rotations = (CUBE_DIMENSIONS[i:] + CUBE_DIMENSIONS[:i] for i in range(3))
    sort_cols = next(
        names
        for names in rotations
        if set(names[: len(grouping_cols)]) == set(grouping_cols)
    )
    group_key = F.struct("cart_id", *grouping_cols)
    previous_key = F.lag(group_key).over(
        Window.partitionBy("cart_id").orderBy(*sort_cols)
    )
    return F.col("cart_id").isNotNull() & ~group_key.eqNullSafe(previous_key)


def revenue_by_city(
    products: DataFrame, lines: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate users, buyers, carts, units and revenue per city. ``users`` must be unique by id.

    City names are trimmed and lowercased, and missing or blank names form a single null group.
    """
    user_cities = users.select("id", normalize_city("city")).toDF("user_id", "city")
    order_lines = lines.select("user_id", "cart_id", "product_id", "quantity")
    cart_sales = store(
        lookup(
            priced_lines(products, order_lines),
            user_cities,
            "user_id",
            "inner",
            keyed_like=lines,
        )
        .groupBy("city", "cart_id", "user_id")
        .agg(*units_and_revenue())
    )
    return _union_and_sum(
        "city",
        user_cities.select("city", F.lit(1).alias("n_users")),
        _distinct_value_indicators(cart_sales, "city", "user_id", "n_buyers"),
        _distinct_value_indicators(cart_sales, "city", "cart_id", "n_carts"),
        cart_sales.select("city", "units", "revenue_cents"),
    )


def _distinct_value_indicators(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Emit a 1 for each distinct non-null value in a group.

    Summing these avoids two distinct counts in one aggregation, which would duplicate every row.
    """
    distinct_values = (
        df.select(group_col, value_col).dropna(subset=value_col).distinct()
    )
    return distinct_values.select(group_col, F.lit(1).alias(output_col))


def _union_and_sum(group_col: str, *dfs: DataFrame) -> DataFrame:
    combined = union_all(dfs)
    return combined.groupBy(group_col).agg(
        *(total(name).alias(name) for name in combined.drop(group_col).columns)
    )
