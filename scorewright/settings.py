"""Settings for the customer satisfaction models, shared by the plans, jobs and streams."""

from scorewright.models.linear import Penalty
from scorewright.models.tuning import penalty_grid

# Percentages of customers used for training, and of training rows fitted in a single validation split.
HOLDOUT_TRAIN_PERCENT = 60
TUNING_TRAIN_PERCENT = 70
VALIDATION_FIT_PERCENT = 75

RIDGE = Penalty(reg_param=0.01, elastic_net=0.0)
LASSO = Penalty(reg_param=0.01, elastic_net=1.0)
ELASTIC_NET = Penalty(reg_param=0.01, elastic_net=0.5)
COMPONENT_RIDGE = Penalty(reg_param=0.001, elastic_net=0.0)
SPARSE_ELASTIC_NET = Penalty(reg_param=0.3, elastic_net=0.8)
TUNING_GRID = penalty_grid(reg_params=(0.05, 0.01), elastic_nets=(0.5, 1.0))

# Iteration limits: short for tuning and sparse data, long for unregularized fits, which may not converge.
SHORT_FIT_MAX_ITER = 10
LONG_FIT_MAX_ITER = 100

N_COMPONENTS = 300
N_COMPONENTS_GRID = (3, 100, 200, 300)
N_PLOTTED_COMPONENTS = 3
N_SPARSE_COMPONENTS = 100

SMOOTHING = 1.0
SMOOTHING_GRID = (0.1, 1.0, 10.0)
