"""Predicates over event-log rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact auth value of a logged-in action; other spellings are not plays.
LOGGED_IN = "Logged In"


def is_play(auth: str = "auth", length: str = "length") -> Column:
    """A play is a logged-in action with a positive length.

    NULL in either column makes the predicate NULL, which a filter drops. The page is not
    looked at, so any logged-in action with a positive length counts.
    """
    return (F.col(auth) == F.lit(LOGGED_IN)) & (F.col(length) > F.lit(0))
