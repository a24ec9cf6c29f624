"""Models trained on order lines and manually labelled product names."""
