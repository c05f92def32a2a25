"""Table operators: joins, rankings, profiles and statistical estimators."""
