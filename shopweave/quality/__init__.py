"""Raw data profiling and audits of the constraints declared by the models."""
