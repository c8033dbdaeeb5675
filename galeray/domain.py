"""Domain definitions shared by all jobs: column names, the study window, splits and stages."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSET_MONTH = ("asset_id", "date")
TARGET = "generation_per_mw"
PRICE = "power_price_gbp_mwh"
WEATHER = ("temp_2m_c", "precip_mm", "solar_radiation_j_m2", "wind_speed_10m")
TECHNOLOGIES = ("offshore_wind", "onshore_wind", "solar")

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


@dataclass(frozen=True)
class Period:
    """An inclusive date range covering whole calendar months."""

    first_day: date
    last_day: date

    def holds(self, column: str = "date") -> Column:
        """Return a predicate that is true when the date column falls within the period."""
        return F.expr(
            f"{column} BETWEEN DATE'{self.first_day}' AND DATE'{self.last_day}'"
        )


@dataclass(frozen=True)
class Split:
    """A chronological split of the panel into training, validation and test months."""

    name: str
    train_end: date
    valid_end: date

    def stage(self) -> Column:
        """Label each row as train, validation or test based on its `date`."""
        return F.expr(f"""CASE WHEN date <= DATE'{self.train_end}' THEN '{TRAIN}'
                     WHEN date <= DATE'{self.valid_end}' THEN '{VALIDATION}'
                     ELSE '{TEST}' END""")


STUDY_WINDOW = Period(date(2018, 1, 1), date(2024, 12, 31))
OPEN_ENDED_PERIOD = Period(STUDY_WINDOW.first_day, date.max)
MAIN_SPLIT = Split("main", train_end=date(2022, 12, 31), valid_end=date(2023, 12, 31))
EARLY_SPLIT = Split("early", train_end=date(2021, 12, 31), valid_end=date(2022, 12, 31))
