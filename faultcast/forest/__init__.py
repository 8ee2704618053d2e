"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) with distributed training and scoring on Spark."""
