"""DataFrame plans over the device tables: features, model inputs, current predictions and reports."""
