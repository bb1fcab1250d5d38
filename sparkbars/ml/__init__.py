"""Next-bar direction models on MLlib: training data, fitting, evaluation, saved model bundles and market regimes."""
