"""Pipeline parameters and dataset configuration checks."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from collections.abc import Mapping


@dataclass(frozen=True)
class PrepConfig:
    """Every tunable number of the preprocessing pipeline, with its default.

    Column names are not configured here; operators take them as keyword arguments.
    """

    min_user_interactions: int = 5
    min_item_interactions: int = 5
    min_rating: float = 1.0
    max_rating: float = 5.0
    min_text_length: int = 10
    max_text_length: int = 2000
    remove_html: bool = True
    remove_urls: bool = True
    url_mode: str = "full"
    lowercase: bool = True
    remove_special_chars: bool = True
    remove_stopwords: bool = False
    stem_words: bool = False
    kcore_max_rounds: int | None = 10
    train_ratio: float = 0.8
    val_ratio: float = 0.1
    seed: int = 42
    time_unit: str = "ms"
    max_per_category: int = 100_000
    kcore_max_samples: int = 200_000
    stats_sample_size: int = 10_000
    empty_text_threshold: float = 0.10
    eval_cutoffs: tuple[int, ...] = (1, 5, 10, 20, 50, 100)
    categories: tuple[str, ...] = field(default_factory=tuple)

    def with_overrides(self, **kwargs) -> "PrepConfig":
        return replace(self, **kwargs)

    @classmethod
    def from_mapping(cls, cfg: Mapping) -> "PrepConfig":
        """Build from a nested dataset configuration such as a parsed YAML file.

        Accepts the preprocessing keys both flat and nested under ``filtering``, and raises
        ``ValueError`` when either interaction threshold is missing.
        """
        pre = dict(cfg.get("preprocessing", cfg))
        filt = dict(pre.get("filtering", {}))
        for key in ("min_interactions_per_user", "min_interactions_per_item"):
            if key not in pre and key not in filt:
                raise ValueError(f"preprocessing config lacks {key}")

        def pick(name, default):
            return pre.get(name, filt.get(name, default))

        base = cls()
        cats = cfg.get("categories", cfg.get("dataset", {}).get("categories", ()))
        return cls(
            min_user_interactions=int(pick("min_interactions_per_user", base.min_user_interactions)),
            min_item_interactions=int(pick("min_interactions_per_item", base.min_item_interactions)),
            min_rating=float(pick("min_rating", base.min_rating)),
            max_rating=float(pick("max_rating", base.max_rating)),
            min_text_length=int(pick("min_text_length", base.min_text_length)),
            max_text_length=int(pick("max_text_length", base.max_text_length)),
            categories=tuple(cats or ()),
        )
