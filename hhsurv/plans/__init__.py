"""Survey stages composed from the operators: recoding, linkage, imputation, models."""
