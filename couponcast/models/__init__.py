"""PCA, tree models and the deep forest. All trees use MLlib's distributed training."""
