-- uses: policy_inputs
-- The series to work out a policy for, each with a service level and its safety factor.
SELECT *, 0.95::DOUBLE AS service_level, 1.645::DOUBLE AS z FROM policy_inputs
