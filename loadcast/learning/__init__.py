"""Distributed training and inference for small neural networks, without collecting the examples."""
