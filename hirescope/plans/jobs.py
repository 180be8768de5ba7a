"""End-to-end jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``, reads the Parquet tables it needs from
``data_dir`` and returns its result as a lazy DataFrame. The cohort jobs cut
the cohort straight from the clean table, which needs no joins; the
publishing job builds the star once and runs every analysis over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators import analysis as A
from ..operators import cleaning as CL
from ..operators import star as ST
from ..operators import approx as AP
from ..operators import dedup as DD
from ..operators import described_skills as DS
from ..operators import employers as EM
from ..operators import history as HI
from ..operators import integrity as IN
from ..operators import market as MK
from ..operators import merge as MG
from ..operators import models as MD
from ..operators import pay as PY
from ..operators import summaries as S
from ..schemas import RAW_COLUMNS
from ..session import run_concurrently, scratch_path
from ..sources import delivered as DV
from ..sources import snapshot as SN
from ..sources.tables import read_raw_postings, read_scrape_files, read_takedowns
from ..streaming import jobs as SJ
from . import publish as PB
from . import refresh as RF
from . import star_store as SS


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.clean_postings(read_raw_postings(spark, data_dir))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cohort(spark: SparkSession, data_dir: str) -> A.Cohort:
    return A.cohort_from_clean(clean(spark, data_dir))


def family_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.data_analyst_cohort(clean(spark, data_dir), rules.DEFAULT_FAMILY, years=None)


# --- cleaning ------------------------------------------------------------------------------

def preview_postings(spark, data_dir):
    return CL.preview_postings(clean(spark, data_dir))


def profile_missing(spark, data_dir):
    return CL.profile_missing(read_raw_postings(spark, data_dir))


def flatten_description(spark, data_dir):
    return CL.flatten_descriptions(read_raw_postings(spark, data_dir))


def classify_job_family(spark, data_dir):
    return CL.job_families(read_raw_postings(spark, data_dir))


def classify_job_level(spark, data_dir):
    return CL.job_levels(read_raw_postings(spark, data_dir))


def normalize_platform(spark, data_dir):
    return CL.platforms(read_raw_postings(spark, data_dir))


def parse_skill_tokens(spark, data_dir):
    return CL.skill_tokens(read_raw_postings(spark, data_dir))


def fill_work_from_home(spark, data_dir):
    return CL.work_from_home_fills(read_raw_postings(spark, data_dir))


def fill_location(spark, data_dir):
    return CL.location_fills(read_raw_postings(spark, data_dir))


def drop_missing_salary(spark, data_dir):
    return CL.salaried_postings(read_raw_postings(spark, data_dir))


def cast_posting_types(spark, data_dir):
    return CL.posting_types(read_raw_postings(spark, data_dir))


def clean_postings(spark, data_dir):
    """Store the clean table and the quarantine; returns the clean table."""
    return CL.write_clean_tables(read_raw_postings(spark, data_dir), scratch_path(spark, "clean"))[0]


def clean_quality_report(spark, data_dir):
    return CL.clean_quality_report(read_raw_postings(spark, data_dir))


def data_analyst_cohort(spark, data_dir):
    return A.data_analyst_cohort(clean(spark, data_dir))


# --- star ----------------------------------------------------------------------------------

def dim_job(spark, data_dir):
    return ST.dim_job(clean(spark, data_dir))


def dim_location(spark, data_dir):
    return ST.dim_location(clean(spark, data_dir))


def extract_state_code(spark, data_dir):
    return ST.location_state_codes(ST.dim_location(clean(spark, data_dir)))


def map_state_name(spark, data_dir):
    return ST.location_states(ST.dim_location(clean(spark, data_dir)))


def dim_company(spark, data_dir):
    return ST.dim_company(clean(spark, data_dir))


def dim_platform(spark, data_dir):
    return ST.dim_platform(clean(spark, data_dir))


def dim_skill(spark, data_dir):
    return ST.dim_skill(clean(spark, data_dir))


def bridge_posting_skill(spark, data_dir):
    c = clean(spark, data_dir)
    return ST.bridge_posting_skill(c, ST.dim_skill(c))


def fact_job_postings(spark, data_dir):
    return ST.build_star(clean(spark, data_dir)).job_postings


def build_star_schema(spark, data_dir):
    """Build the star, write its seven tables, validate keys, and count rows of the written tables."""
    written = ST.write_star(ST.build_star(clean(spark, data_dir)), scratch_path(spark, "star"))
    IN.validate_star(written)
    return ST.star_row_counts(written)


# --- cohort analyses -----------------------------------------------------------------------

def salary_bin_width(spark, data_dir):
    return A.salary_bin_width(family_postings(spark, data_dir))


def salary_distribution(spark, data_dir):
    return A.salary_distribution(family_postings(spark, data_dir))


def salary_trend(spark, data_dir):
    return A.salary_trend(cohort(spark, data_dir))


def top_skills(spark, data_dir):
    return A.top_skills(cohort(spark, data_dir))


def skill_trend(spark, data_dir):
    return A.skill_trend(cohort(spark, data_dir))


def salary_by_skill(spark, data_dir):
    return A.salary_by_skill(cohort(spark, data_dir))


def salary_by_skill_count(spark, data_dir):
    return A.salary_by_skill_count(cohort(spark, data_dir))


def salary_skill_correlation(spark, data_dir):
    return A.salary_skill_correlation(cohort(spark, data_dir))


def hiring_trend(spark, data_dir):
    return A.hiring_trend(cohort(spark, data_dir))


def wfh_trend(spark, data_dir):
    return A.wfh_trend(cohort(spark, data_dir))


def highest_paid_titles(spark, data_dir):
    return A.highest_paid_titles(cohort(spark, data_dir))


def level_distribution(spark, data_dir):
    return A.level_distribution(cohort(spark, data_dir))


def salary_by_level(spark, data_dir):
    return A.salary_by_level(cohort(spark, data_dir))


def entry_level_skills(spark, data_dir):
    return A.entry_level_skills(cohort(spark, data_dir))


def remote_salaries(spark, data_dir):
    return A.remote_salaries(cohort(spark, data_dir))


def onsite_salaries(spark, data_dir):
    return A.onsite_salaries(cohort(spark, data_dir))


def top_companies(spark, data_dir):
    return A.top_companies(cohort(spark, data_dir))


def salary_by_company(spark, data_dir):
    return A.salary_by_company(cohort(spark, data_dir))


def company_top_platforms(spark, data_dir):
    return A.company_top_platforms(cohort(spark, data_dir))


def remote_friendly_companies(spark, data_dir):
    return A.remote_friendly_companies(cohort(spark, data_dir))


def top_platforms(spark, data_dir):
    return A.top_platforms(cohort(spark, data_dir))


def platform_salaries(spark, data_dir):
    return A.platform_salaries(cohort(spark, data_dir))


def platform_trend(spark, data_dir):
    return A.platform_trend(cohort(spark, data_dir))


def remote_platforms(spark, data_dir):
    return A.remote_platforms(cohort(spark, data_dir))


def postings_by_state(spark, data_dir):
    return A.postings_by_state(cohort(spark, data_dir))


def salary_by_state(spark, data_dir):
    return A.salary_by_state(cohort(spark, data_dir))


def level_by_state(spark, data_dir):
    return A.level_by_state(cohort(spark, data_dir))


# --- report statistics ---------------------------------------------------------------------

def band_shares(spark, data_dir):
    return S.band_shares(family_postings(spark, data_dir))


def level_shares(spark, data_dir):
    return S.level_shares(cohort(spark, data_dir))


def top_platform_shares(spark, data_dir):
    return S.top_platform_shares(cohort(spark, data_dir))


def company_platform_mix(spark, data_dir):
    return S.company_platform_mix(cohort(spark, data_dir))


def state_level_mix(spark, data_dir):
    return S.state_level_mix(cohort(spark, data_dir))


def skill_mention_rate(spark, data_dir):
    c = clean(spark, data_dir)
    return S.skill_mention_rate(A.cohort_from_clean(c), c)


def company_remote_share(spark, data_dir):
    return S.company_remote_share(cohort(spark, data_dir))


def platform_remote_share(spark, data_dir):
    return S.platform_remote_share(cohort(spark, data_dir))


def level_pay_progression(spark, data_dir):
    return S.level_pay_progression(cohort(spark, data_dir))


def market_summary(spark, data_dir):
    c = clean(spark, data_dir)
    return S.market_summary(A.cohort_from_clean(c), c)


def salary_moments(spark, data_dir):
    return S.salary_moments(cohort(spark, data_dir))


def salary_histogram(spark, data_dir):
    return S.salary_histogram(cohort(spark, data_dir))


def normal_probability_points(spark, data_dir):
    return S.normal_probability_points(cohort(spark, data_dir))


def variance_f_test(spark, data_dir):
    return S.variance_f_test(cohort(spark, data_dir))


def welch_t_test(spark, data_dir):
    return S.welch_t_test(cohort(spark, data_dir))


def remote_pay_gap_tests(spark, data_dir):
    return S.remote_pay_gap_tests(cohort(spark, data_dir))


def platform_salary_quartiles(spark, data_dir):
    return S.platform_salary_quartiles(cohort(spark, data_dir))


def skill_count_trendline(spark, data_dir):
    return S.skill_count_trendline(cohort(spark, data_dir))


def wfh_share(spark, data_dir):
    return S.wfh_share(cohort(spark, data_dir))


def top_paying_companies(spark, data_dir):
    return S.top_paying_companies(cohort(spark, data_dir))


def hiring_trend_extremes(spark, data_dir):
    return S.hiring_trend_extremes(cohort(spark, data_dir))


def state_dispersion(spark, data_dir):
    return S.state_dispersion(cohort(spark, data_dir))


def top_cities_by_state(spark, data_dir):
    return S.top_cities_by_state(cohort(spark, data_dir))


def state_volume_vs_pay(spark, data_dir):
    return S.state_volume_vs_pay(cohort(spark, data_dir))


def level_state_matrix(spark, data_dir):
    return S.level_state_matrix(cohort(spark, data_dir))



# --- deliveries, integrity and takedowns ---------------------------------------------------

def ingest_scrape_files(spark, data_dir):
    """Land the delivered files, then return all landed records."""
    landed = DV.land_scrape_files(read_scrape_files(spark, data_dir), scratch_path(spark, "landing"))
    return landed.select("file_name", *RAW_COLUMNS)


def merged_postings(spark, data_dir) -> DataFrame:
    raw = read_raw_postings(spark, data_dir)
    return MG.merge_scrape_deliveries(raw, DV.delivered_records(read_scrape_files(spark, data_dir)))


def stored_merge(spark, data_dir, path: str) -> DataFrame:
    """Store the bulk scrape as a posting table at ``path`` and merge the delivered files into it."""
    MG.write_posting_table(MG.as_posting_table(read_raw_postings(spark, data_dir)), path)
    MG.merge_into_posting_table(DV.delivered_records(read_scrape_files(spark, data_dir)), path)
    return MG.posting_table(spark, path)


def merge_scrape_deliveries(spark, data_dir):
    """The stored posting table after merging the delivered files, which rewrites only what they touch."""
    return stored_merge(spark, data_dir, scratch_path(spark, "postings")).select(*RAW_COLUMNS, "source_file")


def refresh_star_schema(spark, data_dir):
    """Store the star of the bulk scrape, then bring it up to date with deliveries and takedowns.

    Returns the refreshed fact table with the skills of each posting.
    """
    run = scratch_path(spark, "star")
    MG.write_posting_table(MG.as_posting_table(read_raw_postings(spark, data_dir)), f"{run}/postings")
    bulk = MG.posting_table(spark, f"{run}/postings").select(*RAW_COLUMNS)
    SS.store_star(CL.clean_postings(bulk), f"{run}/star", upto=1)
    MG.merge_into_posting_table(DV.delivered_records(read_scrape_files(spark, data_dir)), f"{run}/postings")
    star = SS.refresh_star(spark, f"{run}/star", f"{run}/postings", read_takedowns(spark, data_dir))
    return SS.postings_with_skills(star)


def posting_history(spark, data_dir):
    return HI.posting_history(read_raw_postings(spark, data_dir), DV.delivered_records(read_scrape_files(spark, data_dir)))


def delivery_report(spark, data_dir):
    files = read_scrape_files(spark, data_dir)
    return HI.delivery_report(read_raw_postings(spark, data_dir), files, DV.parse_delivered_files(files))


def apply_takedowns(spark, data_dir):
    """Postings left after takedowns; the request log and the remaining skill links are stored beside them."""
    run, requests = scratch_path(spark, "takedowns"), read_takedowns(spark, data_dir)
    before = stored(clean(spark, data_dir), f"{run}/before")
    left = IN.apply_takedowns(before, requests)
    run_concurrently({"log": lambda: stored(IN.takedown_log(before, requests), f"{run}/log"),
                      "links": lambda: stored(ST.bridge_posting_skill(left, ST.dim_skill(before)), f"{run}/posting_skill")})
    return left


def check_primary_keys(spark, data_dir):
    """Keys of a star built before merging: bulk rows plus every delivered record, appended."""
    raw = read_raw_postings(spark, data_dir)
    records = DV.ingest_scrape_files(read_scrape_files(spark, data_dir)).drop("file_name")
    appended = raw.unionByName(records)
    return IN.check_primary_keys(ST.build_star(CL.clean_postings(appended)))


def check_foreign_keys(spark, data_dir):
    return IN.check_foreign_keys(ST.build_star(clean(spark, data_dir)))


def cascade_delete(spark, data_dir):
    """Row counts of the star before and after deleting its busiest company with cascades."""
    return IN.delete_busiest_company(ST.build_star(clean(spark, data_dir)))


def snapshot_postings(spark, data_dir):
    return SN.snapshot_postings(read_raw_postings(spark, data_dir), scratch_path(spark, "snapshot"))


def extend_company_keys(spark, data_dir):
    existing = ST.dim_company(clean(spark, data_dir))
    merged_clean = CL.clean_postings(merged_postings(spark, data_dir).drop("source_file"))
    return stored(MG.extend_company_keys(existing, merged_clean), scratch_path(spark, "companies"))


def publish_analysis_tables(spark, data_dir):
    star = ST.build_star(clean(spark, data_dir))
    return PB.publish_analysis_tables(star, scratch_path(spark, "published"))


def publish_analysis_tables_versions(spark, data_dir):
    """Publish all analyses of the bulk scrape, then of the merged postings, then of those that takedowns leave.

    Returns the row counts of every table in each of the three versions.
    """
    root = scratch_path(spark, "versions")
    merged = CL.clean_postings(merged_postings(spark, data_dir))
    for postings in (clean(spark, data_dir), merged, IN.apply_takedowns(merged, read_takedowns(spark, data_dir))):
        PB.publish_version(postings, root)
    return PB.version_report(spark, root)


# --- the whole market ----------------------------------------------------------------------

def market_cube(spark, data_dir):
    return MK.market_cube(clean(spark, data_dir))


def compare_job_families(spark, data_dir):
    return MK.compare_job_families(clean(spark, data_dir))


def career_moves(spark, data_dir):
    return MK.career_moves(clean(spark, data_dir))


def employer_profiles(spark, data_dir):
    """Profiles of all employers of clean postings; copies are recognised among all raw postings."""
    return EM.employer_profiles(clean(spark, data_dir), DD.cross_board_duplicates(read_raw_postings(spark, data_dir)))


def recover_salaries(spark, data_dir):
    return PY.recover_salaries(read_raw_postings(spark, data_dir))


def extract_description_skills(spark, data_dir):
    return DS.extract_description_skills(read_raw_postings(spark, data_dir))


def explain_pay_change(spark, data_dir):
    return PY.explain_pay_change(A.data_analyst_cohort(clean(spark, data_dir)))


def skill_bundles(spark, data_dir):
    return MK.skill_bundles(A.data_analyst_cohort(clean(spark, data_dir)))


# --- duplicates ----------------------------------------------------------------------------

def latest_job_versions(spark, data_dir):
    return DD.latest_job_versions(read_raw_postings(spark, data_dir))


def cross_board_duplicates(spark, data_dir):
    return DD.cross_board_duplicates(read_raw_postings(spark, data_dir))


# --- approximate summaries -----------------------------------------------------------------

def approx_salary_quantiles(spark, data_dir):
    return AP.approx_salary_quantiles(cohort(spark, data_dir))


def approx_distinct_companies(spark, data_dir):
    return AP.approx_distinct_companies(clean(spark, data_dir))


def approx_top_skills(spark, data_dir):
    return AP.approx_top_skills(clean(spark, data_dir))


# --- models --------------------------------------------------------------------------------

def salary_regression(spark, data_dir):
    """Fit the model and store its coefficients, and beside them how well it fits its training rows."""
    run = scratch_path(spark, "salary-model")
    rows = stored(A.data_analyst_cohort(clean(spark, data_dir)), f"{run}/postings")
    fitted = stored(MD.salary_regression(rows), f"{run}/coefficients")
    stored(regression_fit(rows, fitted), f"{run}/fit")
    return fitted


def regression_fit(rows, coefficients=None):
    """n, r2 and rmse of the salary model on the salaried postings of a cohort."""
    train = rows.where(F.col("salary_standardized").isNotNull())
    train = MD.with_target(MD.posting_features(train, MD.top_skills_by_group(rows, (), 10)))
    return MD.fit_quality(train, MD.fit_linear_model(train) if coefficients is None else coefficients)


def salary_prediction(spark, data_dir):
    typed = CL.typed_postings(read_raw_postings(spark, data_dir), salaried_only=False)
    return MD.salary_prediction(typed.where(F.size("errors") == 0))


# --- streams -------------------------------------------------------------------------------

def _stream_source(data_dir: str, name: str) -> str:
    # Arriving files are matched by a glob, so the folder can keep receiving more.
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def stream_ingest_files(spark, data_dir):
    run = scratch_path(spark, "stream-ingest")
    return SJ.stream_ingest_files(spark, _stream_source(data_dir, "scrape_files"), f"{run}/landing",
                                  f"{run}/checkpoint")


def stream_merge_deliveries(spark, data_dir):
    run = scratch_path(spark, "stream-merge")
    table = SJ.stream_merge_deliveries(spark, read_raw_postings(spark, data_dir),
                                       _stream_source(data_dir, "scrape_files"), f"{run}/postings",
                                       f"{run}/checkpoint")
    return table.select("posting_id", "date_time", "salary", "salary_standardized", "company_name", "title",
                        "source_file")


def stream_monthly_postings(spark, data_dir):
    run = scratch_path(spark, "stream-monthly")
    return SJ.stream_monthly_postings(spark, _stream_source(data_dir, "raw_postings"), f"{run}/result",
                                      f"{run}/checkpoint")


def stream_skill_counts(spark, data_dir):
    run = scratch_path(spark, "stream-skills")
    return SJ.stream_skill_counts(spark, _stream_source(data_dir, "raw_postings"), f"{run}/result",
                                  f"{run}/checkpoint")


# --- added reports -------------------------------------------------------------------------

def quarantined_postings(spark, data_dir):
    return CL.quarantined_postings(read_raw_postings(spark, data_dir))


def malformed_scrape_records(spark, data_dir):
    return DV.malformed_records(read_scrape_files(spark, data_dir))


def takedown_log(spark, data_dir):
    return IN.takedown_log(clean(spark, data_dir), read_takedowns(spark, data_dir))


def salary_regression_fit(spark, data_dir):
    return regression_fit(A.data_analyst_cohort(clean(spark, data_dir)))


def incremental_analysis_refresh(spark, data_dir):
    """Build all analysis tables from the bulk scrape, merge the delivered files, and refresh what they changed."""
    run = scratch_path(spark, "refresh")
    raw = read_raw_postings(spark, data_dir)
    takedowns = read_takedowns(spark, data_dir)
    MG.write_posting_table(MG.as_posting_table(raw), f"{run}/postings")
    bulk = MG.posting_table(spark, f"{run}/postings").select(*RAW_COLUMNS)
    RF.build_analysis_tables(IN.apply_takedowns(CL.clean_postings(bulk), takedowns), f"{run}/tables")
    MG.merge_into_posting_table(DV.delivered_records(read_scrape_files(spark, data_dir)), f"{run}/postings")
    return RF.refresh_analysis_tables(spark, f"{run}/tables", f"{run}/postings", takedowns)
