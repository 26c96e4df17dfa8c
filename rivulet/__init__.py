"""rivulet: event analytics as composable Spark DataFrame functions.

Every operator takes a DataFrame and returns a DataFrame, so jobs compose with
``DataFrame.transform`` and run on tables and, where Spark allows, on Structured
Streaming inputs. Planning, shuffles and state storage are left to Spark.
"""

from rivulet.session import build_session, checkpoint_root
from rivulet.tables import load, readings

__all__ = ["build_session", "checkpoint_root", "load", "readings"]
