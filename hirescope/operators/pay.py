"""Pay as postings show it, and what lies behind a change in average pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import rules

HOURS_A_YEAR = 2080
_AMOUNT = r"\$?((?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?)(k?)"
#: One amount, or two joined by a hyphen or en dash, for a year or an hour.
SHOWN_PAY = rf"(?i)\A{_AMOUNT}(?:[-–]{_AMOUNT})? (a year|an hour)\z"


def shown_salary(text: Column) -> Column:
    """Yearly pay from text such as ``80K–95K a year``: the amount, or the mean of two; null if it can't be read."""
    text = F.trim(text)
    part = lambda i: F.regexp_extract(text, SHOWN_PAY, i)
    amount = lambda i: F.replace(part(i), F.lit(","), F.lit("")).try_cast("decimal(22,8)") \
        * F.when(part(i + 1) == "", 1).otherwise(1000).cast("decimal(4,0)")
    two = part(3) != ""
    yearly = F.when(F.lower(part(5)) == "an hour", HOURS_A_YEAR).otherwise(1).cast("decimal(4,0)")
    total = F.when(two, (amount(1) + amount(3)) * F.lit("0.5").cast("decimal(2,1)")).otherwise(amount(1))
    return F.when(text.rlike(SHOWN_PAY), F.round((total * yearly).try_cast("decimal(38,9)"), 4).try_cast("decimal(18,4)"))


def recover_salaries(raw: DataFrame) -> DataFrame:
    """Compare each salaried posting's standardized salary with the pay it shows, and fill it in where it is missing.

    status: ``agrees`` or ``conflict`` where both are known (within 1 or not),
    ``recovered`` where only the shown pay can be read, ``unchecked`` where
    only the standardized salary can, ``missing`` where neither can.
    """
    text = F.when(F.trim("salary") != "", F.col("salary")).otherwise(F.concat("salary_pay", F.lit(" "), "salary_rate"))
    rows = raw.where("salary is not null").select("posting_id", shown_salary(text).alias("shown_salary"),
                                                  C.parse_salary(F.col("salary_standardized")).alias("given_salary"))
    shown, given = F.col("shown_salary"), F.col("given_salary")
    status = F.when(shown.isNotNull() & given.isNotNull(), F.when(F.abs(shown - given) <= 1, "agrees").otherwise("conflict")) \
        .when(shown.isNotNull(), "recovered").when(given.isNotNull(), "unchecked").otherwise("missing")
    return rows.select("posting_id", "shown_salary", "given_salary", F.coalesce(given, shown).alias("salary"), status.alias("status"))


def explain_pay_change(cohort: DataFrame, years: tuple[int, int] = rules.DEFAULT_YEARS) -> DataFrame:
    """Split the change in average salary between two years into effects of pay and of the mix, for each value of four dimensions.

    The pay effect of a value is its change in mean salary, weighted by its
    mean share of postings; the mix effect is its change in share, weighted by
    how far its pay lies from the overall mean. Within a dimension all effects
    add up to the whole change.
    """
    first, last = years
    pay = F.col("salary_standardized")
    cells = cohort.where(pay.isNotNull()).groupBy(
        F.year("date_time").alias("year"), "job_level", "platform", C.state_name(F.col("location")).alias("state"),
        C.is_remote(F.col("location")).cast("string").alias("remote")).agg(F.count(F.lit(1)).alias("n"), F.sum(pay).alias("pay"))
    dimensions = ("job_level", "platform", "state", "remote")
    spread = cells.select("year", "n", "pay", F.explode(F.array(*(
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions))).alias("of")).select("year", "n", "pay", "of.*")
    of = lambda year, column: F.coalesce(F.sum(F.when(F.col("year") == year, F.col(column))), F.lit(0))
    rows = spread.groupBy("dimension", "value").agg(*(of(y, c).alias(f"{c}_{y}") for y in years for c in ("n", "pay")))
    whole = Window.partitionBy("dimension")
    mean = lambda pay, n: F.try_divide(pay.cast("double"), n)
    for y in years:
        total, paid = F.sum(f"n_{y}").over(whole), F.sum(f"pay_{y}").over(whole)
        rows = rows.withColumn(f"share_{y}", F.try_divide(F.col(f"n_{y}").cast("double"), total)) \
            .withColumn(f"mean_{y}", mean(F.col(f"pay_{y}"), F.when(F.col(f"n_{y}") > 0, F.col(f"n_{y}")))).withColumn(f"all_{y}", mean(paid, total))
    share_a, share_b = F.col(f"share_{first}"), F.col(f"share_{last}")
    mean_a, mean_b = (F.coalesce(F.col(f"mean_{a}"), F.col(f"mean_{b}")) for a, b in ((first, last), (last, first)))
    cents = lambda effect: F.round(effect.cast("decimal(38,10)"), 2).cast("double")
    return rows.where(share_a.isNotNull() & share_b.isNotNull()).select(
        "dimension", "value", f"share_{first}", f"share_{last}", f"mean_{first}", f"mean_{last}",
        cents((mean_b - mean_a) * (share_a + share_b) / 2).alias("pay_effect"),
        cents((share_b - share_a) * ((mean_a + mean_b) / 2 - (F.col(f"all_{first}") + F.col(f"all_{last}")) / 2)).alias("mix_effect"))
