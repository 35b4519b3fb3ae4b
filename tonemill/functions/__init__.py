"""Column functions. All are row-wise transformations, so none triggers a shuffle."""
