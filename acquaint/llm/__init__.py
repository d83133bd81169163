"""Text corpus preprocessing for language model training. No other package imports this one."""
