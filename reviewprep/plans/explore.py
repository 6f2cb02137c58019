"""Profile each category's raw reviews and save the profile as CSV."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reviewprep.operators.reports import category_counts, category_profile, rating_distribution
from reviewprep.sources.readers import list_categories
from reviewprep.sources.sinks import write_summary_csv


@dataclass
class Exploration:
    categories: DataFrame
    profile: DataFrame
    category_rows: DataFrame
    rating_counts: DataFrame
    csv_path: str | None


def explore_categories(reviews: DataFrame, catalog: DataFrame | None = None,
                       output_dir: str | None = None) -> Exploration:
    """Available categories, the per-category profile (written as one CSV with a header), and
    the numbers behind the charts: rows per category and rating counts per category."""
    profile = category_profile(reviews)
    path = write_summary_csv(profile.orderBy("category"), f"{output_dir.rstrip('/')}/category_profile") if output_dir else None
    return Exploration(list_categories(reviews, catalog), profile, category_counts(reviews),
                       rating_distribution(reviews), path)
