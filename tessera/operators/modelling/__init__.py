"""Design matrix, exact stratified split, scaling, PCA, boosted trees, scoring and metrics."""
