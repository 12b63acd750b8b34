"""Model training: data splits, feature encoding, classifiers, tuning and score bands."""
