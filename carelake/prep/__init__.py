"""Data exploration and preprocessing: profiling, imputation, outlier detection, scaling and patient clustering."""
