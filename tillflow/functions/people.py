"""Age group and gender labels for the dashboard."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, floor, lit, when

# Age group labels, youngest first: "20 and under", "21 to 30", "over 30".
AGE_GROUPS = ("20岁及以下", "21岁到30岁", "30岁以上")
# Gender labels: "male", "female".
GENDERS = ("男", "女")


def age_years(birthday: Column | str, as_of: datetime.date) -> Column:
    """Return the age on ``as_of`` in complete 365-day years."""
    return floor(datediff(lit(as_of), birthday) / 365)


def age_group(birthday: Column | str, as_of: datetime.date) -> Column:
    """Return the age group label, or null for a null birthday. Despite its label, the middle group includes age 20."""
    age = age_years(birthday, as_of)
    youngest, middle, oldest = AGE_GROUPS
    return when(age < 20, youngest).when(age <= 30, middle).when(age > 30, oldest)


def gender_name(gender: str) -> Column:
    """Map exactly ``M`` to the male label and any other value to female, as the dashboard has only two labels."""
    male, female = GENDERS
    return when(col(gender) == "M", male).otherwise(female)
