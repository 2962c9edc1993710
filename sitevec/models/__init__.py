"""Text models, and models trained on the stored vectors and pages."""
