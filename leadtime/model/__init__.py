"""The delivery-days regressor: encoding, training, evaluation, hyperparameter search and versioning."""
