"""Feature encoding and the price, purchase, recommendation and segmentation models."""
