"""Configuration for feature engineering, model training and reporting."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

# Category levels in ordinal encoding order, starting at 0. Values are matched
# exactly; note the trailing space in the oldest age band.
GENDER_LEVELS = ("F", "M")
DISABILITY_LEVELS = ("N", "Y")
AGE_LEVELS = ("0-35", "35-55", "55<= ")
EDUCATION_LEVELS = (
    "No Formal quals",
    "Lower Than A Level",
    "A Level or Equivalent",
    "HE Qualification",
    "Post Graduate Qualification",
)
IMD_LEVELS = (
    "0-10%",
    "10-20%",
    "20-30%",
    "30-40%",
    "40-50%",
    "50-60%",
    "60-70%",
    "70-80%",
    "80-90%",
    "90-100%",
    "Unknown",
)

# Common alternative spellings of two of the levels above. They are encoded as -1
# unless this mapping is passed as ``Settings.level_aliases``.
COMMON_ALIASES = {"age_band": {"55<=": "55<= "}, "imd_band": {"10-20": "10-20%"}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and training options.

    Attributes:
        parallel_fits: Number of forests a job trains concurrently.
        cache_node_ids: Ignored, as training needs no node ID cache. Kept so that saved settings still load.
    """

    trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 1
    max_bins: int = 32
    parallel_fits: int = 4
    cache_node_ids: bool = True


@dataclass(frozen=True)
class Settings:
    """Settings for the early cutoff, pass/fail labels, categorical encoding and model evaluation.

    Attributes:
        cutoff_pct: Percentage of the course length up to which events count as early.
        exam_type: Assessment type that is excluded from early coursework.
        pass_mark: Minimum passing score for a submission.
        passing_results: Final results labelled 1; any other known result is labelled 0.
        failing_results: Final results expected among those labelled 0.
        unknown_imd: Fill value for a missing deprivation (IMD) band.
        level_aliases: Per-column value replacements applied before encoding.
        null_keys_match: Whether to use null-safe join keys when building the feature table.
        click_bins: Number of quantile bins for early clicks.
        test_pct: Percentage of labelled enrolments held out as the test set.
        reported_features: Number of top features to report.
        correlated_features: Number of top features in the correlation matrix.
    """

    cutoff_pct: int = 25
    exam_type: str = "Exam"
    pass_mark: float = 40.0
    passing_results: Sequence[str] = ("Pass", "Distinction")
    failing_results: Sequence[str] = ("Fail", "Withdrawn")
    gender_levels: Sequence[str] = GENDER_LEVELS
    disability_levels: Sequence[str] = DISABILITY_LEVELS
    age_levels: Sequence[str] = AGE_LEVELS
    education_levels: Sequence[str] = EDUCATION_LEVELS
    imd_levels: Sequence[str] = IMD_LEVELS
    unknown_imd: str = "Unknown"
    level_aliases: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    null_keys_match: bool = False
    click_bins: int = 4
    test_pct: int = 20
    seed: int = 42
    reported_features: int = 10
    correlated_features: int = 15
    forest: ForestSettings = ForestSettings()

    def __post_init__(self) -> None:
        if not 0 < self.cutoff_pct <= 100:
            raise ValueError(
                f"cutoff_pct must be above 0 and at most 100, not {self.cutoff_pct}"
            )
        if not 0 < self.test_pct < 100:
            raise ValueError(
                f"test_pct must be above 0 and below 100, not {self.test_pct}"
            )
        if self.click_bins < 2:
            raise ValueError(f"click_bins must be at least 2, not {self.click_bins}")

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object, using defaults for missing keys."""
        values = json.loads(text)
        forest = ForestSettings(**values.pop("forest", {}))
        return cls(
            forest=forest,
            **{k: tuple(v) if isinstance(v, list) else v for k, v in values.items()},
        )


DEFAULTS = Settings()
