"""Compare query results with pandas and plain Python references on the shared data, without SQL.

Each reference function computes the expected rows for its query and may omit columns.
"""

import hashlib
import json
import math
import re
import string
from collections import Counter
from datetime import datetime
from functools import cached_property
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tabrisk.credit import (
    CATEGORICAL_COLUMNS,
    CREDIT_COLUMNS,
    ID_COLUMN,
    LABEL_COLUMN,
    NUMERIC_COLUMNS,
    PREDICTORS,
    TARGET_COLUMN,
)
from tabrisk.functions.text import STOP_WORDS
from tabrisk.plans import (
    charts,
    cleaning,
    features,
    films,
    portfolio,
    quality,
    regression,
    reports,
    statistics,
    streams,
)
from tests import brute_force
from tests.support import load, running

NUMBERS = list(NUMERIC_COLUMNS)
CODES = list(CATEGORICAL_COLUMNS)
CREDIT = list(CREDIT_COLUMNS)
BILL_NUMBERS = ["total_bill", "tip", "guests"]
SHOWN = ["age_years", "credit_amount", "duration_months"]
SEGMENT_COLUMNS = ["savings_status", "employment_duration"]

REFERENCE_QUERIES = {}


def register_reference(query):
    def register(reference_fn):
        REFERENCE_QUERIES[query] = reference_fn
        return reference_fn

    return register


def make_pandas_df(rows, column_names: str) -> pd.DataFrame:
    return pd.DataFrame(list(rows), columns=column_names.split())


def divide_round_half_up(numerator, denominator, digits):
    return (2 * 10**digits * numerator + denominator) // (2 * denominator) / 10**digits


class ReferenceTables:
    """Source tables loaded from a data directory, plus derived tables shared by several queries."""

    def __init__(self, data_dir: str):
        self.folder = data_dir
        self.applicants = load(data_dir, "applicants")
        self.films = load(data_dir, "films")
        self.codebook = load(data_dir, "codebook")
        self.bills = (
            load(data_dir, "bills")
            .replace([np.inf, -np.inf], np.nan)
            .sort_values("row_id")
        )
        labelled_df = self.applicants.query("credit_risk in (1, 2)")
        risk_labels = labelled_df[TARGET_COLUMN].map({1: "good", 2: "bad"})
        self.labelled = labelled_df.assign(
            is_bad_risk=labelled_df[TARGET_COLUMN] - 1, credit_risk_label=risk_labels
        )
        self.lines = (
            load(data_dir, "raw_lines")
            .set_index(["file_id", "line_no"])
            .sort_index()
            .line
        )
        self.declared = load(data_dir, "raw_files").set_index("file_id")
        self.meanings = {
            name: dict(zip(group.code, group.meaning))
            for name, group in self.codebook.groupby("feature")
        }
        self.codes = {name: list(code_map) for name, code_map in self.meanings.items()}
        self.model = load(data_dir, "saved_model").iloc[0]

    @cached_property
    def fields(self) -> pd.Series:
        return self.lines.str.findall(r"[^ \t\r]+").loc[
            lambda found: found.str.len() > 0
        ]

    @cached_property
    def parsed(self) -> pd.DataFrame:
        complete_records = self.fields[self.fields.str.len() == 21]
        raw_df = pd.DataFrame(complete_records.tolist(), complete_records.index, CREDIT)
        numeric_columns = [*NUMBERS, TARGET_COLUMN]
        is_parseable = raw_df[numeric_columns].apply(
            lambda column: column.str.fullmatch(r"NA|[+-]?[0-9]{1,9}(\.[0-9]{1,6})?")
        )
        return (
            raw_df[is_parseable.all(axis=1)]
            .where(raw_df != "NA")
            .astype(dict.fromkeys(numeric_columns, float))
        )

    @cached_property
    def sound(self) -> pd.DataFrame:
        numeric_df = self.parsed[NUMBERS]
        is_valid = self.parsed[CODES].isin(self.codes).all(axis=1) & (
            (numeric_df > 0) & (numeric_df % 1 == 0)
        ).all(axis=1)
        return self.parsed[is_valid & self.parsed[TARGET_COLUMN].isin([1, 2])].eval(
            f"{LABEL_COLUMN} = {TARGET_COLUMN} - 1"
        )

    @cached_property
    def files(self) -> pd.DataFrame:
        contents = (self.lines + "\n").groupby("file_id").sum().str.encode("utf-8")
        checksums_df = pd.DataFrame(
            {"sha256": contents.map(lambda raw: hashlib.sha256(raw).hexdigest())}
        )
        files_df = checksums_df.assign(
            byte_count=contents.map(len),
            record_count=self.fields.groupby("file_id").size(),
        )
        files_df = files_df.join(self.declared, how="outer")
        valid_targets = self.sound.groupby("file_id")[TARGET_COLUMN]
        all_rows_valid = (
            valid_targets.size().reindex(files_df.index) == files_df.record_count
        )
        counts_match = (
            files_df.expected_rows.fillna(files_df.record_count)
            == files_df.record_count
        )
        is_valid = (
            all_rows_valid
            & counts_match
            & (valid_targets.nunique().reindex(files_df.index) == 2)
        )
        return files_df.assign(
            verified=files_df.sha256 == files_df.pinned_sha256, is_valid=is_valid
        )

    @cached_property
    def scored(self) -> pd.DataFrame:
        scored_df = self.applicants.assign(
            p=brute_force.deployed_probabilities(self.folder, self.applicants)
        )
        return scored_df.assign(
            risk_band=brute_force.assign_risk_bands(scored_df.p),
            flagged=scored_df.p >= self.model.threshold,
        )

    @cached_property
    def contributions(self) -> pd.DataFrame:
        return brute_force.deployed_shapley_values(
            self.folder, self.applicants
        ).set_index(self.applicants[ID_COLUMN])

    @cached_property
    def forms(self) -> pd.DataFrame:
        return brute_force.validate_and_score_submissions(self.folder)

    @cached_property
    def scores(self) -> pd.DataFrame:
        return (
            load(self.folder, "score_log")
            .drop_duplicates()
            .query("0 <= probability <= 1")
            .merge(self.labelled)
        )

    @cached_property
    def term_weights(self) -> pd.DataFrame:
        terms = self.films.description.fillna("").str.lower().str.findall(r"\w\w+")
        counts = (
            pd.DataFrame(terms.map(Counter).tolist(), self.films.film_id)
            .fillna(0)
            .sort_index()
        )
        tfidf = counts * (1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum())))
        return tfidf.div(np.linalg.norm(tfidf, axis=1), axis=0).fillna(0)

    @cached_property
    def cosines(self) -> pd.DataFrame:
        pairs = (
            (self.term_weights @ self.term_weights.T)
            .rename_axis(index="film_a", columns="film_b")
            .stack()
        )
        return pairs.reset_index(name="similarity")


def _aggregate_segments(df: pd.DataFrame, group_columns: list[str]) -> pd.DataFrame:
    counts = df.groupby(group_columns, dropna=False)[LABEL_COLUMN].agg(
        applicants="size", bad_risk_count="sum"
    )
    return counts.assign(
        bad_risk_percent=divide_round_half_up(
            100 * counts.bad_risk_count, counts.applicants, 2
        )
    )


def _unpivot_features(
    df: pd.DataFrame, columns: list[str], value_name: str, id_columns=()
) -> pd.DataFrame:
    return df.melt(list(id_columns), columns, "feature", value_name).dropna(
        subset=value_name
    )


def _build_feature_stats_df(**stats: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(stats).rename_axis("feature")


def _outliers(values: pd.Series) -> pd.Series:
    q1, q3 = values.quantile([0.25, 0.75])
    return (values < q1 - 1.5 * (q3 - q1)) | (values > q3 + 1.5 * (q3 - q1))


def _compute_threshold_metrics(scores: pd.DataFrame, threshold: float) -> dict:
    tn, fp, fn, tp = np.bincount(
        (2 * scores[LABEL_COLUMN] + (scores.probability >= threshold)).astype(int),
        minlength=4,
    )
    rates = {
        "recall_bad": divide_round_half_up(tp, tp + fn or 1, 4),
        "f1": divide_round_half_up(2 * tp, 2 * tp + fp + fn or 1, 4),
    }
    return {"tn": tn, "fp": fp, "fn": fn, "tp": tp, "total_cost": 5 * fn + fp, **rates}


def _compute_cost_curve(scores: pd.DataFrame) -> pd.DataFrame:
    """Return the metrics for each candidate threshold, sorted with the best threshold first."""
    curve = pd.DataFrame(
        {"threshold_percent": pct, **_compute_threshold_metrics(scores, pct / 100)}
        for pct in range(10, 91)
    )
    return curve.sort_values(
        ["total_cost", "recall_bad", "f1", "threshold_percent"], ascending=[1, 0, 0, 1]
    )


def _compute_auc(scores: pd.DataFrame) -> float:
    return (
        brute_force.auc(scores[LABEL_COLUMN], scores.probability)
        if scores[LABEL_COLUMN].nunique() == 2
        else np.nan
    )


def _estimate_density(values: pd.Series, num_points: int, margin: int) -> pd.DataFrame:
    bandwidth = values.std() * len(values) ** -0.2
    grid = np.linspace(
        values.min() - margin * bandwidth, values.max() + margin * bandwidth, num_points
    )
    kernels = (
        np.exp(-0.5 * (np.subtract.outer(grid, values.to_numpy()) / bandwidth) ** 2)
        / bandwidth
        / math.sqrt(math.tau)
    )
    return pd.DataFrame(
        {"point_no": range(num_points), "x": grid, "density": kernels.mean(axis=1)}
    )


@register_reference(streams.stream_raw_ingest)
def loaded_and_quarantined_lines(data):
    amounts_by_file = (
        data.sound.reindex(data.fields.index).groupby("file_id").credit_amount
    )
    return amounts_by_file.agg(loaded_rows="count", total_amount="sum").assign(
        quarantined_rows=amounts_by_file.size() - amounts_by_file.count()
    )


def _build_report(**sections) -> pd.DataFrame:
    rows = [
        (section, feature, metric, value)
        for section, feature_metrics in sections.items()
        for feature, metrics in feature_metrics.items()
        for metric, value in metrics.items()
    ]
    return make_pandas_df(rows, "section feature item figure")


@register_reference(reports.data_quality_report)
def quality_figures(data):
    df, null_mask = data.parsed, data.parsed.isna()
    overview = {
        "rows": len(df),
        "unsound_rows": len(df) - len(data.sound),
        "missing_cells": null_mask.sum().sum(),
    }
    overview |= {
        "completeness_percent": 100 - 100 * null_mask.mean(axis=None),
        "duplicate_rows": df.duplicated().sum(),
    }
    counts = {
        "good": (df[TARGET_COLUMN] == 1).sum(),
        "bad": (df[TARGET_COLUMN] == 2).sum(),
    }
    scales = {"count": 1, "percent": 100 / len(df)}
    return _build_report(
        overview={"all": overview},
        column={
            name: {"missing": null_mask[name].sum(), "distinct": df[name].nunique()}
            for name in CREDIT
        },
        code={name: df[name].value_counts() for name in CODES},
        target={
            TARGET_COLUMN: {
                f"{name}_{metric}": n * scale
                for name, n in counts.items()
                for metric, scale in scales.items()
            }
        },
        numeric=df[NUMBERS].agg(["min", "mean", "median", "max"]),
    )


@register_reference(reports.eda_report)
def exploratory_figures(data):
    df = data.sound
    summary = df[NUMBERS].describe().rename({"25%": "q1", "50%": "median", "75%": "q3"})
    fences = summary.T.eval(
        "lower_fence = 2.5 * q1 - 1.5 * q3\nupper_fence = 2.5 * q3 - 1.5 * q1"
    ).iloc[:, -2:]
    class_stats = {
        name: {
            "count": len(group),
            "percent": 100 * len(group) / len(df),
            **group[SHOWN].mean().add_prefix("mean_"),
        }
        for name, group in df.groupby(df[TARGET_COLUMN].map({1: "good", 2: "bad"}))
    }
    return _build_report(
        numeric=summary,
        outlier=fences.assign(count=df[NUMBERS].apply(_outliers).sum()).T,
        correlation={
            name: {"pearson": df[name].corr(df[LABEL_COLUMN])} for name in NUMBERS
        },
        code_count={name: df[name].value_counts() for name in CODES},
        code_bad_percent={
            name: 100 * df.groupby(name)[LABEL_COLUMN].mean() for name in CODES
        },
        **{"class": class_stats},
    )


@register_reference(quality.data_dictionary)
def codes_against_the_codebook(data):
    observed_df = (
        _unpivot_features(data.applicants, CODES, "code")
        .value_counts()
        .reset_index(name="observed_rows")
    )
    codes_df = observed_df.merge(
        data.codebook[["feature", "code", "meaning"]], how="outer", indicator="status"
    )
    statuses = {"left_only": "undocumented", "right_only": "unused", "both": "observed"}
    return codes_df.assign(status=codes_df.status.astype(str).map(statuses)).fillna(
        {"observed_rows": 0}
    )


@register_reference(quality.unknown_codes)
def undocumented_codes(data):
    return codes_against_the_codebook(data).query("status == 'undocumented'")[
        ["feature", "code", "observed_rows"]
    ]


@register_reference(quality.inspect_csv)
def csv_columns(data):
    df = data.bills.replace("", None)
    stats = {
        "filled_rows": df.count(),
        "empty_rows": df.isna().sum(),
        "distinct_values": df.nunique(),
    }
    return pd.DataFrame(stats).rename_axis("column_name")


@register_reference(quality.validate_portfolio)
def broken_rules(data):
    df = data.applicants[CREDIT]
    counts = {
        "missing_value": df.isna().sum(),
        "undocumented_code": df[CODES].count() - df[CODES].isin(data.codes).sum(),
        "not_positive_whole": (df[NUMBERS] <= 0).sum(),
        "unknown_outcome": {
            TARGET_COLUMN: df[TARGET_COLUMN].count() - len(data.labelled)
        },
        "duplicate_rows": {None: df.duplicated().sum()},
    }
    violations = (
        (rule, column, count)
        for rule in counts
        for column, count in counts[rule].items()
        if count
    )
    return make_pandas_df(violations, "rule column_name violations")


@register_reference(quality.quality_overview)
def completeness(data):
    df = data.applicants[CREDIT]
    metrics = (
        len(df),
        df.isna().sum().sum(),
        df.duplicated().sum(),
        100 * df.notna().mean(axis=None),
    )
    return make_pandas_df(
        [metrics], "row_count missing_cells duplicate_rows completeness_percent"
    )


@register_reference(quality.column_profile)
def gaps_and_distinct_values(data):
    stats = {
        "missing_values": data.applicants.isna().sum(),
        "distinct_values": data.applicants.nunique(),
    }
    return pd.DataFrame(stats).rename_axis("column_name")


@register_reference(portfolio.grouped_credit_risk)
def segments(data):
    return _aggregate_segments(data.labelled, SEGMENT_COLUMNS)


@register_reference(portfolio.risk_counts)
def class_sizes(data):
    return (
        data.labelled[[TARGET_COLUMN, "credit_risk_label"]]
        .value_counts()
        .to_frame("applicants")
    )


@register_reference(portfolio.catalog_portfolio_queries)
def standard_answers(data):
    means = data.labelled[SHOWN[1:]].mean().add_prefix("average_")
    return class_sizes(data).assign(applicant_count=len(data.labelled), **means)


@register_reference(portfolio.applicant_count)
def known_outcomes(data):
    return make_pandas_df([len(data.labelled)], "applicant_count")


@register_reference(portfolio.average_credit_amount)
def mean_amount(data):
    return make_pandas_df([data.labelled.credit_amount.mean()], "average_credit_amount")


@register_reference(portfolio.average_loan_duration)
def mean_term(data):
    return make_pandas_df(
        [data.labelled.duration_months.mean()], "average_duration_months"
    )


@register_reference(portfolio.portfolio_overview)
def front_page(data):
    metrics = json.loads(data.model.metadata_json)["holdout_metrics"]
    bad_count = data.labelled[LABEL_COLUMN].sum()
    overview = len(data.labelled), bad_count, metrics["roc_auc"], metrics["recall"]
    return make_pandas_df([overview], "applicants bad_count roc_auc recall")


@register_reference(portfolio.decode_labels)
def decoded(data):
    return data.applicants[[ID_COLUMN, *CODES]].replace(data.meanings)


@register_reference(portfolio.portfolio_bad_rates)
def rates_by_label(data):
    unpivoted_df = _unpivot_features(
        data.labelled.replace(data.meanings), SEGMENT_COLUMNS, "label", [LABEL_COLUMN]
    )
    rates = unpivoted_df.groupby(["feature", "label"])[LABEL_COLUMN].mean()
    return pd.DataFrame(
        {
            "bad_risk_percent": 100 * rates,
            "rate_rank": rates.groupby("feature").rank(method="first"),
        }
    )


@register_reference(portfolio.category_bad_rates)
def rates_by_code(data):
    return _aggregate_segments(
        _unpivot_features(data.labelled, CODES, "code", [LABEL_COLUMN]),
        ["feature", "code"],
    )


@register_reference(portfolio.value_counts)
def shares(data):
    string_df = data.applicants.astype({TARGET_COLUMN: "Int64"}).astype("string")
    counts = _unpivot_features(
        string_df, [*CODES, TARGET_COLUMN], "value"
    ).value_counts()
    return pd.DataFrame(
        {
            "n": counts,
            "percent": 100 * counts / counts.groupby("feature").transform("sum"),
        }
    )


@register_reference(portfolio.filter_applicants)
def large_or_long_bad_loans(data):
    loans_df = data.applicants.query(
        "credit_risk == 2 and (credit_amount > 10000 or 48 <= duration_months <= 120)"
    )
    return loans_df[[ID_COLUMN, *NUMBERS]]


@register_reference(portfolio.top_loans)
def largest_loans(data):
    return (
        data.applicants.sort_values(ID_COLUMN)
        .nlargest(100, "credit_amount")[[ID_COLUMN, "purpose"]]
        .assign(place=range(1, 101))
    )


@register_reference(portfolio.arrival_numbers)
def arrival_order(data):
    return data.applicants[[ID_COLUMN]].assign(
        arrival_no=data.applicants[ID_COLUMN].rank()
    )


@register_reference(features.features_target)
def examples(data):
    return data.labelled[[ID_COLUMN, *PREDICTORS, LABEL_COLUMN]]


@register_reference(streams.stream_daily_bands)
def daily_bands(data):
    submissions_df = data.forms.assign(
        submitted_on=data.forms.submitted_at.dt.date,
        outcome=data.forms.band.fillna("REJECTED"),
    )
    return submissions_df.groupby(["submitted_on", "outcome"]).probability.agg(
        forms="size", mean_probability="mean"
    )


@register_reference(streams.stream_branch_bad_rates)
def branch_months(data):
    month = data.applicants.applied_at.dt.to_period("M").dt.start_time.dt.date.rename(
        "applied_month"
    )
    groups = data.applicants.assign(bad=data.labelled[LABEL_COLUMN]).groupby(
        ["branch_id", month], dropna=False
    )
    counts = groups.bad.agg(applicants="size", labelled_count="count", bad_count="sum")
    return counts.assign(average_credit_amount=groups.credit_amount.mean())


@register_reference(cleaning.clean_bills)
def cleaned(data):
    deduped_df = (
        data.bills.dropna(subset=["payment_id", "total_bill"])
        .drop_duplicates("payment_id")
        .set_index("row_id")
    )
    normalized_df = (
        deduped_df[["payer_name", "smoker"]]
        .apply(lambda column: column.str.strip(" ").str.lower())
        .replace("", None)
    )
    tip_columns = {
        "tip": deduped_df.tip.fillna(deduped_df.tip.mean()),
        "tip_filled": deduped_df.tip.isna(),
    }
    return normalized_df.fillna({"smoker": normalized_df.smoker.mode()[0]}).assign(
        **tip_columns
    )


@register_reference(cleaning.drop_null_columns)
def complete_columns(data):
    null_counts = data.bills.isna().sum()
    return pd.DataFrame(
        {"missing_values": null_counts, "kept": null_counts == 0}
    ).rename_axis("column_name")


@register_reference(cleaning.drop_null_rows)
def complete_rows(data):
    return data.bills.dropna()


@register_reference(cleaning.dedup_exact)
def distinct_bills(data):
    return data.bills.groupby(list(data.bills.columns[1:]), dropna=False).row_id.agg(
        row_id="min", copies="size"
    )


@register_reference(cleaning.dedup_by_key)
def first_bills(data):
    return data.bills.drop_duplicates("payment_id")


@register_reference(cleaning.impute_mean_mode)
def mean_and_mode_filled(data):
    fill_values = {
        **data.bills[BILL_NUMBERS].mean(),
        **data.bills[["sex", "smoker"]].mode().iloc[0],
    }
    return data.bills[["row_id", *fill_values]].fillna(fill_values)


@register_reference(cleaning.impute_median)
def median_filled(data):
    return data.bills[["row_id", *BILL_NUMBERS]].fillna(
        data.bills[BILL_NUMBERS].median()
    )


@register_reference(cleaning.forward_fill)
def carried_forward(data):
    return data.bills[["row_id", "total_bill", "tip", "smoker"]].ffill()


@register_reference(cleaning.backward_fill)
def carried_backward(data):
    return data.bills[["row_id", "total_bill", "tip", "smoker"]].bfill()


@register_reference(cleaning.reshape_strings)
def reshaped(data):
    name = data.bills.payer_name.str
    return data.bills[["row_id"]].assign(
        name_head=name[:5],
        name_middle=name[2:5],
        name_tail=name[-10:-4],
        a_count=name.count("A"),
        first_space=name.find(" "),
        underscored=name.replace(" ", "_"),
        centered=name.center(60, "*"),
        dashed=data.bills.card_ref.str.join("-"),
        zero_filled=data.bills.payment_id.str.zfill(50),
    )


@register_reference(cleaning.normalize_case)
def letter_cases(data):
    name = data.bills.payer_name.str
    case_columns = {
        "name_lower": name.lower(),
        "name_upper": name.upper(),
        "name_title": name.title(),
    }
    return data.bills[["row_id"]].assign(
        **case_columns, name_swapped=name.swapcase(), is_upper=name.isupper()
    )


@register_reference(cleaning.standardize_dates)
def iso_dates(data):
    def to_iso_date(text: str) -> str | None:
        for date_format in ("%Y-%m-%d", "%Y.%m.%d", "%d/%m/%Y", "%b %d,%Y"):
            parsed_date = pd.to_datetime(text, format=date_format, errors="coerce")
            if parsed_date is not pd.NaT and (
                date_format.startswith("%b") or len(text) == 10
            ):
                return datetime.strftime(parsed_date, "%Y-%m-%d")
        return None

    return data.bills[["row_id"]].assign(
        iso_date=data.bills.paid_on.str.strip(" ").map(to_iso_date, na_action="ignore")
    )


@register_reference(statistics.central_tendency)
def centres(data):
    values = data.bills[BILL_NUMBERS]
    return _build_feature_stats_df(
        mean_value=values.mean(),
        median_value=values.median(),
        mode_value=values.mode().iloc[0],
    )


@register_reference(statistics.dispersion)
def spreads(data):
    values = data.bills[BILL_NUMBERS]
    iqr = values.quantile(0.75) - values.quantile(0.25)
    return _build_feature_stats_df(
        value_range=values.max() - values.min(), sample_variance=values.var(), iqr=iqr
    )


@register_reference(statistics.distribution_shape)
def shapes(data):
    values = data.bills[BILL_NUMBERS]
    return _build_feature_stats_df(
        sample_skewness=values.skew(), excess_kurtosis=values.kurt()
    )


@register_reference(statistics.crosstab)
def pairs_of_categories(data):
    counts = data.bills[["sex", "smoker"]].value_counts()
    percent_of_sex = 100 * counts / counts.groupby("sex").transform("sum")
    return pd.DataFrame(
        {
            "n": counts,
            "percent_of_sex": percent_of_sex,
            "percent_of_all": 100 * counts / counts.sum(),
        }
    )


@register_reference(statistics.describe_measures)
def summaries(data):
    stat_names = {"count": "n", "25%": "q1", "50%": "median", "75%": "q3"}
    return (
        data.applicants[NUMBERS].describe().rename(stat_names).T.rename_axis("feature")
    )


@register_reference(statistics.iqr_outliers)
def strict_outliers(data):
    return _build_feature_stats_df(
        outliers=data.applicants[NUMBERS].apply(_outliers).sum()
    )


@register_reference(statistics.iqr_outliers_midpoint)
def inclusive_outliers(data):
    values = data.applicants[NUMBERS]
    q1, q3 = (values.quantile(q, interpolation="midpoint") for q in (0.25, 0.75))
    is_low = values <= q1 - 1.5 * (q3 - q1)
    is_high = values >= q3 + 1.5 * (q3 - q1)
    return _build_feature_stats_df(
        q1=q1, q3=q3, low_outliers=is_low.sum(), high_outliers=is_high.sum()
    )


@register_reference(statistics.pearson_matrix)
def correlations(data):
    return (
        data.applicants[NUMBERS]
        .corr()
        .stack()
        .rename_axis(["feature_a", "feature_b"])
        .to_frame("pearson_r")
    )


@register_reference(statistics.target_correlation)
def correlations_with_the_outcome(data):
    pearson_r = data.labelled[NUMBERS].corrwith(data.labelled[LABEL_COLUMN])
    return _build_feature_stats_df(
        pearson_r=pearson_r, place=pearson_r.abs().rank(ascending=False)
    )


@register_reference(statistics.group_means)
def class_means(data):
    return data.labelled.groupby("credit_risk_label")[SHOWN].mean().add_prefix("mean_")


@register_reference(statistics.branch_binomial)
def branch_likelihoods(data):
    branches_df = (
        data.labelled.groupby("branch_id", dropna=False)[LABEL_COLUMN]
        .agg(n="size", bad_count="sum")
        .astype(int)
    )
    bad_rate = data.labelled[LABEL_COLUMN].mean()
    probabilities = [
        math.comb(n, k) * bad_rate**k * (1 - bad_rate) ** (n - k)
        for n, k in branches_df.to_numpy().tolist()
    ]
    return branches_df.assign(
        probability=probabilities, log_probability=np.log(probabilities)
    )


@register_reference(charts.amount_histogram)
def amount_bins(data):
    loans_df = data.labelled.dropna(subset="credit_amount")
    edges = np.histogram_bin_edges(loans_df.credit_amount, 35)
    histograms = {
        label: np.histogram(amounts, edges)[0]
        for label, amounts in loans_df.groupby("credit_risk_label").credit_amount
    }
    rows = (
        (label, bin_no, edges[bin_no], count)
        for label in histograms
        for bin_no, count in enumerate(histograms[label])
    )
    return make_pandas_df(rows, "credit_risk_label bin_no bin_start applicants")


@register_reference(charts.fixed_range_histogram)
def age_bins(data):
    counts, edges = np.histogram(data.applicants.age_years.dropna(), 10, (0, 100))
    return pd.DataFrame(
        {
            "bin_no": range(10),
            "bin_start": edges[:-1],
            "bin_end": edges[1:],
            "applicants": counts,
        }
    )


@register_reference(charts.box_stats)
def boxes(data):
    unpivoted_df = _unpivot_features(
        data.labelled, SHOWN, "value", ["credit_risk_label"]
    )
    groups = unpivoted_df.groupby(["feature", "credit_risk_label"]).value
    return groups.agg(
        q2="median",
        whisker_low=lambda values: values[~_outliers(values)].min(),
        whisker_high=lambda values: values[~_outliers(values)].max(),
        outliers=lambda values: _outliers(values).sum(),
    )


@register_reference(charts.pair_bins)
def bubbles(data):
    loans_df = data.labelled.dropna(subset=SHOWN)
    bins = (
        20
        * (loans_df[SHOWN] - loans_df[SHOWN].min())
        // np.ptp(loans_df[SHOWN], axis=0)
    ).clip(upper=19)
    pair_dfs = [
        loans_df.assign(feature_x=x, feature_y=y, bin_x=bins[x], bin_y=bins[y])
        for x, y in combinations(SHOWN, 2)
    ]
    groups = pd.concat(pair_dfs).groupby(
        ["feature_x", "feature_y", "credit_risk_label", "bin_x", "bin_y"]
    )
    return groups.installment_rate.agg(applicants="size", mean_installment_rate="mean")


@register_reference(charts.kde_1d)
def density_curve(data):
    return _estimate_density(data.bills.total_bill.dropna(), 200, margin=3)


@register_reference(charts.violin_stats)
def violins(data):
    totals_by_day = (
        data.bills.dropna(subset="total_bill").groupby("day_name").total_bill
    )
    nonconstant_groups = (
        (day, totals) for day, totals in totals_by_day if totals.nunique() > 1
    )
    density_dfs = (
        _estimate_density(group, 100, 0).assign(
            day_name=day, median_value=group.median()
        )
        for day, group in nonconstant_groups
    )
    return pd.concat(density_dfs)


@register_reference(features.standard_scale)
def standardised(data):
    values = data.bills.set_index("row_id")[BILL_NUMBERS]
    return ((values - values.mean()) / values.std(ddof=0)).add_suffix("_z")


@register_reference(features.minmax_scale)
def range_scaled(data):
    values = data.bills.set_index("row_id")[BILL_NUMBERS]
    return ((values - values.min()) / (values.max() - values.min())).add_suffix(
        "_scaled"
    )


@register_reference(features.one_hot)
def indicators(data):
    dummies = pd.get_dummies(
        data.bills[["sex", "smoker", "day_name", "meal"]], dtype=int
    )
    return data.bills[["row_id"]].assign(indicators=dummies.to_numpy().tolist())


@register_reference(regression.linear_regression)
def predicted_tips(data):
    bills_df = data.bills.dropna(subset="total_bill")
    slope, intercept = np.polyfit(
        *bills_df[["total_bill", "tip"]].dropna().to_numpy().T, 1
    )
    return bills_df[["row_id"]].assign(
        slope=slope, residual=bills_df.tip - intercept - slope * bills_df.total_bill
    )


@register_reference(films.clean_tokens)
def content_words(data):
    descriptions = (
        data.films.description.fillna("")
        .str.lower()
        .str.translate(str.maketrans("", "", string.punctuation))
    )
    tokens = [
        [word for word in description.split() if word not in STOP_WORDS]
        for description in descriptions
    ]
    return data.films[["film_id"]].assign(tokens=tokens)


@register_reference(films.tfidf_weights)
def weights(data):
    return (
        data.term_weights.rename_axis(columns="term")
        .stack()
        .to_frame("weight")
        .query("weight > 0")
    )


@register_reference(films.cosine_pairs)
def similar_films(data):
    return data.cosines.query("film_a < film_b and similarity >= 0.5")


@register_reference(films.recommend_films)
def recommendations(data):
    candidates_df = data.cosines.query("film_a != film_b").set_axis(
        ["film_id", "recommended_id", "similarity"], axis=1
    )
    ranks = (
        candidates_df.similarity.round(9)
        .groupby(candidates_df.film_id)
        .rank(method="first", ascending=False)
    )
    return candidates_df.assign(place=ranks).query("place <= 3")


@register_reference(films.jaccard_pairs)
def overlapping_films(data):
    token_sets = sorted(
        (film.film_id, set((film.description or "").split()))
        for film in data.films.itertuples()
    )
    overlaps = (
        (a, b, len(x & y), len(x | y)) for (a, x), (b, y) in combinations(token_sets, 2)
    )
    pairs_df = make_pandas_df(overlaps, "film_a film_b shared_tokens all_tokens")
    return pairs_df.query("5 * shared_tokens >= 3 * all_tokens > 0")


@pytest.fixture(scope="module")
def data(small):
    return ReferenceTables(small)


@pytest.fixture(scope="module")
def results(request, spark, small):
    with running(request, spark, small) as query_results:
        yield query_results


def _normalize_rows(df: pd.DataFrame) -> list[list]:
    """Return rows in a deterministic order, with numbers cast to float and nulls replaced by None."""

    def normalize_value(value):
        if isinstance(value, list | np.ndarray):
            return str(np.asarray(value).tolist())
        return (
            None
            if pd.isna(value)
            else float(value) if isinstance(value, int | float | np.number) else value
        )

    def sort_key(row: list) -> str:
        return str(
            [
                round(value, 5) + 0.0 if isinstance(value, float) else value
                for value in row
            ]
        )

    return sorted(
        (
            [normalize_value(value) for value in row]
            for row in df.itertuples(index=False)
        ),
        key=sort_key,
    )


def _agree(found, wanted) -> bool:
    both_floats = isinstance(found, float) and isinstance(wanted, float)
    return (
        math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
        if both_floats
        else found == wanted
    )


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_pandas(results, data, query):
    expected_df, actual_df = (
        REFERENCE_QUERIES[query](data),
        results[query].result().to_pandas(),
    )
    expected_df = expected_df.reset_index(drop=expected_df.index.names == [None])
    columns = [name for name in actual_df.columns if name in expected_df.columns]
    assert (
        len(columns) == len(expected_df.columns)
        and len(actual_df) == len(expected_df) > 0
    )
    for actual_row, expected_row in zip(
        _normalize_rows(actual_df[columns]),
        _normalize_rows(expected_df[columns]),
        strict=True,
    ):
        assert all(
            map(_agree, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
