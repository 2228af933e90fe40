"""Forecasting study configuration: event filters and modelling parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

MEASURES = ("incidents", "observations")


@dataclass(frozen=True)
class Study:
    """Settings shared by the panel, feature, model and search jobs.

    Attributes:
        day_column: The string column that holds the event date.
        strict_dates: Fail on an unparseable event date instead of dropping the event.
        units: Business units to include. Empty means all units.
        excluded_units: Units to exclude, such as offices with too few reports to model.
        excluded_types: A regular expression; events whose type contains a match are excluded.
        active_days_only: Keep only the days on which a unit logged an observation.
        widths: The window sizes of the trailing sums, in panel rows.
        horizon: The number of following panel rows whose incidents are summed into the label.
        first_day: The first day to model. Earlier days still contribute to the trailing sums.
        warm_up_days: If set, each unit is modelled from this many days after its own first day,
            instead of from ``first_day``.
        test_percent: The percentage of each unit's labelled rows to hold out, rounded up to a
            whole row.
        folds: The number of cross-validation folds.
        trees: The number of trees per random forest.
        seed: The random seed for both the split and the forests.
    """

    day_column: str = "event_occurred_lday"
    strict_dates: bool = False
    units: tuple[str, ...] = ()
    excluded_units: tuple[str, ...] = ("Central Support",)
    excluded_types: str | None = "Material Release"
    active_days_only: bool = False
    widths: tuple[int, ...] = (3, 7, 14, 30, 45)
    horizon: int = 14
    first_day: date = date(2018, 1, 1)
    warm_up_days: int | None = None
    test_percent: int = 20
    folds: int = 3
    trees: int = 40
    seed: int = 9

    def __post_init__(self) -> None:
        if (
            not self.widths
            or min(self.widths) < 1
            or len(set(self.widths)) < len(self.widths)
        ):
            raise ValueError(
                f"widths must be distinct positive numbers, got {self.widths}"
            )
        if self.horizon < 1 or self.trees < 1:
            raise ValueError("horizon and trees must be at least 1")
        if self.folds < 2:
            raise ValueError("cross-validation needs at least 2 folds")
        if not 0 <= self.test_percent < 100:
            raise ValueError("test_percent must be from 0 to 99")

    @property
    def counted_columns(self) -> tuple[str, ...]:
        """The event log columns required to build the daily panel."""
        return ("business_unit", self.day_column, "event_kind", "event_type")

    @property
    def predictors(self) -> tuple[str, ...]:
        """The feature columns: the weekday, followed by every trailing sum."""
        sum_columns = (
            f"{measure}_prev{width}" for measure in MEASURES for width in self.widths
        )
        return ("weekday", *sum_columns)

    @property
    def label(self) -> str:
        """The name of the label column."""
        return f"incidents_next{self.horizon}"

    @property
    def baseline(self) -> str:
        """The naive forecast column: the incident count of the preceding period."""
        if self.horizon not in self.widths:
            raise ValueError(
                f"the naive forecast needs a trailing sum of width {self.horizon}"
            )
        return f"incidents_prev{self.horizon}"

    @property
    def activity(self) -> str:
        """The reporting activity column: the observation count over the widest window."""
        return f"observations_prev{max(self.widths)}"


#: Two-week forecast by local date, excluding material releases.
FORECAST_STUDY = Study()

#: Two-week forecast by server date, limited to days on which a unit logged an observation.
ACTIVE_DAYS_STUDY = Study(
    day_column="event_occurred_date",
    excluded_types=None,
    active_days_only=True,
    widths=(3, 7, 15, 30, 45),
    trees=50,
)

#: Predictor search, which evaluates every horizon from 1 through ``horizon``.
SEARCH_STUDY = Study(
    day_column="event_occurred_date",
    excluded_types=None,
    active_days_only=True,
    widths=(3, 7, 15, 30),
    horizon=7,
    trees=50,
)

#: Blocked cross-validation on ten consecutive date ranges, with smaller forests.
BLOCKED_STUDY = Study(folds=10, trees=10)

#: Trailing sums over calendar days, lagged by one week.
LAGGED_STUDY = Study(
    day_column="event_occurred_date",
    excluded_types=None,
    widths=(7, 15),
    first_day=date(2017, 12, 1),
    folds=10,
    trees=10,
    seed=7,
)

#: Counts by server date, including all event types.
ALL_TYPES_STUDY = Study(day_column="event_occurred_date", excluded_types=None)
