"""Dishes and what goes into them: recipe costs, ingredient use, and dishes ordered together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.money import money

# Base unit and how many of it one unit holds; units not listed only match themselves.
UNIT_SIZES = {"g": ("g", 1), "kg": ("g", 1000), "ml": ("ml", 1), "l": ("ml", 1000)}


def _measure(unit: Column) -> tuple[Column, Column]:
    """The base unit of ``unit``, whatever its case and surrounding white space, and its size."""
    plain = F.lower(F.regexp_replace(unit, r"^\s+|\s+$", ""))
    base, size = plain, F.lit(1)
    for name, (basic, count) in UNIT_SIZES.items():
        base = F.when(plain == name, F.lit(basic)).otherwise(base)
        size = F.when(plain == name, F.lit(count)).otherwise(size)
    return base, size


def ingredient_amounts(ingredients: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every ingredient row with the stock it takes, waste included, in the stock item's unit.

    ``amount`` is null without a stock item or if the units can't be converted.
    """
    items = inventory.select(F.col("id").alias("inventory_id"), F.col("unit").alias("item_unit"), "unit_cost", "item_name")
    base, size = _measure(F.col("unit"))
    item_base, item_size = _measure(F.col("item_unit"))
    taken = F.col("quantity") * (100 + F.coalesce("waste_percentage", F.lit(0))) * size
    amount = F.when(base == item_base, taken.cast("decimal(24,4)") / (100 * item_size))
    return ingredients.join(items, "inventory_id", "left").select("id", "recipe_id", "inventory_id", "item_name", "unit_cost", amount.alias("amount"))


def recipe_costing(recipes: DataFrame, ingredients: DataFrame, inventory: DataFrame, menu: DataFrame) -> DataFrame:
    """Food cost of one serving of every recipe, and the margin its dish leaves.

    Costs are summed exactly and rounded to cents once.  Ingredients that can't be costed
    add nothing and are counted.
    """
    cost = (F.col("amount").cast("decimal(24,8)") * F.col("unit_cost")).cast("decimal(30,8)")
    costs = ingredient_amounts(ingredients, inventory).groupBy("recipe_id").agg(
        F.count("*").alias("ingredient_count"), F.count_if(cost.isNull()).alias("uncosted_count"), F.sum(cost).alias("cost")
    )
    servings = F.coalesce("serving_size", F.lit(1))
    food_cost = F.when(servings >= 1, F.round(F.col("cost").cast("decimal(24,8)") / servings.cast("decimal(10,0)"), 2))
    dishes = menu.select(F.col("id").alias("menu_item_id"), F.col("name").alias("dish_name"), "price")
    return (
        recipes.select(F.col("id").alias("recipe_id"), "menu_item_id", "serving_size")
        .join(costs, "recipe_id", "left")
        .join(dishes, "menu_item_id", "left")
        .withColumn("food_cost", money(food_cost))
        .select(
            "recipe_id", "menu_item_id", "dish_name",
            *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("ingredient_count", "uncosted_count")),
            "food_cost", "price", money(F.col("price") - F.col("food_cost")).alias("margin"),
        )
    )


def expected_use(orders: DataFrame, lines: DataFrame, recipes: DataFrame, ingredients: DataFrame, inventory: DataFrame, by: list[str]) -> DataFrame:
    """Stock that the dishes of ``orders`` should have used by recipe, per item and the columns ``by`` of the orders.

    Lines are added up per dish before recipes are applied, so the join with the ingredients
    sees one row per dish however many were sold.  A dish with several recipes is made by
    the one with the smallest id.
    """
    sold = lines.join(orders.select(F.col("id").alias("order_id"), *by), "order_id").groupBy(*by, "menu_item_id").agg(F.sum("quantity").alias("sold"))
    chosen = recipes.where("menu_item_id is not null").groupBy("menu_item_id").agg(F.min_by(F.struct("id", "serving_size"), "id").alias("recipe"))
    servings = F.coalesce("recipe.serving_size", F.lit(1))
    chosen = chosen.where(servings >= 1).select("menu_item_id", F.col("recipe.id").alias("recipe_id"), servings.alias("servings"))
    used = ingredient_amounts(ingredients, inventory).where("amount is not null")
    per_dish = chosen.join(used, "recipe_id").groupBy("menu_item_id", "inventory_id").agg(
        F.sum(F.col("amount").cast("double") / F.col("servings")).alias("per_dish")
    )
    return sold.join(per_dish, "menu_item_id").groupBy(*by, "inventory_id").agg(F.sum(F.col("sold") * F.col("per_dish")).alias("expected_use"))


def purchase_plan(use: DataFrame, inventory: DataFrame) -> DataFrame:
    """What to order so that stock covers ``use`` (inventory_id, expected_use) once more and stays at its reorder level."""
    items = inventory.select(F.col("id").alias("inventory_id"), "supplier_id", "reorder_level", "quantity", F.col("unit_cost").alias("unit_price"))
    known = items.join(use, "inventory_id", "left").withColumn("expected_use", F.coalesce("expected_use", F.lit(0.0)))
    missing = F.coalesce("reorder_level", F.lit(0)) - F.col("quantity")
    known = known.withColumn("order_quantity", F.col("expected_use") + missing.cast("double")).where("order_quantity > 0")
    total = (F.col("order_quantity") * F.col("unit_price").cast("double")).alias("total_amount")
    return known.select("supplier_id", "inventory_id", "expected_use", "order_quantity", "unit_price", total)


def ingredient_usage(orders: DataFrame, lines: DataFrame, recipes: DataFrame, ingredients: DataFrame, inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """Per month and stock item: what the dishes of ``orders`` should have used, and what was logged as used.

    A month and item that only one side knows have 0 on the other.
    """
    expected = expected_use(orders.withColumn("month", F.trunc("created_at", "month")), lines, recipes, ingredients, inventory, ["month"])
    logged = movements.where("transaction_type = 'sale'").groupBy(F.trunc("created_at", "month").alias("month"), "inventory_id").agg(
        money(F.sum("quantity")).alias("logged_use")
    )
    names = inventory.select(F.col("id").alias("inventory_id"), "item_name")
    both = expected.join(logged, ["month", "inventory_id"], "full").join(names, "inventory_id")
    both = both.withColumn("expected_use", F.coalesce("expected_use", F.lit(0.0))).withColumn("logged_use", money(F.coalesce("logged_use", F.lit(0))))
    return both.select("month", "inventory_id", "item_name", "expected_use", "logged_use", (F.col("logged_use").cast("double") - F.col("expected_use")).alias("difference"))


def dishes_bought_together(orders: DataFrame, lines: DataFrame, menu: DataFrame) -> DataFrame:
    """How many of ``orders`` hold both dishes of a pair, and how that compares to chance.

    Baskets with the same dishes are counted as one with a weight before pairs are made
    within each, so the usual small baskets cost little however many there are.  A pair of
    a dish with itself carries that dish's own count through the same shuffle.
    """
    dishes = menu.select(F.col("id").alias("menu_item_id"))
    counting = lines.where("quantity >= 1").join(dishes, "menu_item_id", "left_semi")
    baskets = (
        counting.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        .groupBy("order_id").agg(F.array_sort(F.collect_set("menu_item_id")).alias("dishes"))
        .groupBy("dishes").agg(F.count("*").alias("n"))
    )
    pairs = F.expr("flatten(transform(dishes, (a, i) -> transform(slice(dishes, i + 1, size(dishes)), b -> struct(a as a, b as b))))")
    first = F.when((F.col("pair.a") == F.col("pair.b")) & (F.col("pair.a") == F.col("dishes")[0]), F.col("n"))
    counted = baskets.select("n", "dishes", F.explode(pairs).alias("pair")).select("pair.a", "pair.b", "n", first.alias("basket"))
    counted = counted.groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("basket").alias("baskets"))
    own = lambda side: counted.where("a = b").select(F.col("a").alias(side), F.col("n").alias(f"baskets_{side}"))
    total = counted.agg(F.sum("baskets").alias("baskets_in_all"))
    return (
        counted.where("a < b").join(own("a"), "a").join(own("b"), "b").crossJoin(F.broadcast(total))
        .select(
            F.col("a").alias("item_a"), F.col("b").alias("item_b"), F.col("n").alias("baskets_together"), "baskets_a", "baskets_b",
            (F.col("n").cast("double") * F.col("baskets_in_all") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
        )
    )
